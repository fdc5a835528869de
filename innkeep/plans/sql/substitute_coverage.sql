WITH shift_rows AS (
  SELECT DISTINCT 'reception_shift' AS feed, seq, hotel_id, day, rtrim(employee_id) AS employee_id, substitute_id
  FROM reception_shift WHERE employee_id IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'cleaning_shift' AS feed, seq, hotel_id, day, rtrim(employee_id) AS employee_id, substitute_id
  FROM cleaning_shift WHERE employee_id IS NOT NULL
), per_day AS (
  SELECT employee_id, day,
         count(*) FILTER (WHERE feed = 'reception_shift') AS reception_shifts,
         count(*) FILTER (WHERE feed = 'cleaning_shift') AS cleaning_shifts
  FROM shift_rows GROUP BY 1, 2
)
SELECT r.feed, r.seq, r.hotel_id, r.day, r.employee_id, r.substitute_id, p.reception_shifts, p.cleaning_shifts,
       (r.substitute_id IS NOT NULL AND length(rtrim(r.substitute_id)) > 0) AS has_substitute
FROM shift_rows r JOIN per_day p ON p.employee_id = r.employee_id AND p.day = r.day
WHERE p.reception_shifts >= 2 OR (p.reception_shifts >= 1 AND p.cleaning_shifts >= 1)
