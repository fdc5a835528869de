-- Shared CTE prefix: parking requests with the dates of their code's first booking request.
WITH first_req AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT b.*, row_number() OVER (PARTITION BY rtrim(booking_code) ORDER BY seq) AS rn FROM booking b
  ) WHERE rn = 1
), ps AS (
  SELECT DISTINCT p.seq, p.hotel_id, p.spot, rtrim(p.booking_code) AS code, f.check_in, f.check_out
  FROM parking p JOIN first_req f ON rtrim(f.booking_code) = rtrim(p.booking_code)
  WHERE f.check_in IS NOT NULL AND f.check_out IS NOT NULL
)
