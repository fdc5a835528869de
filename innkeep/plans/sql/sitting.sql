-- Shared CTE prefix: dining requests once per seq with their sitting time in seconds.
WITH d1 AS (
  SELECT DISTINCT * FROM dining
), d2 AS (
  SELECT d1.*, trim(sitting_time) AS tt FROM d1
), d3 AS (
  SELECT d2.*,
    CASE WHEN regexp_matches(tt, '^[0-9]{1,2}:[0-9]{2}$') THEN
           CAST(split_part(tt, ':', 1) AS INTEGER) * 3600 + CAST(split_part(tt, ':', 2) AS INTEGER) * 60
         WHEN regexp_matches(tt, '^[0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN
           CAST(split_part(tt, ':', 1) AS INTEGER) * 3600 + CAST(split_part(tt, ':', 2) AS INTEGER) * 60
           + CAST(split_part(tt, ':', 3) AS INTEGER)
    END AS raw_s,
    CASE WHEN regexp_matches(tt, '^[0-9]{1,2}:[0-9]{2}(:[0-9]{2})?$')
          AND NOT regexp_matches(tt, '^[0-9]:[0-9]{2}:[0-9]{2}$')
          AND CAST(split_part(tt, ':', 1) AS INTEGER) <= 23 AND CAST(split_part(tt, ':', 2) AS INTEGER) <= 59
          AND (split_part(tt, ':', 3) = '' OR CAST(split_part(tt, ':', 3) AS INTEGER) <= 59)
         THEN TRUE ELSE FALSE END AS ok
  FROM d2
), ds AS (
  SELECT d3.* EXCLUDE (raw_s, ok, tt), CASE WHEN ok THEN raw_s END AS sitting_s FROM d3
)
