-- with: stays
SELECT CAST(sum(guests) AS BIGINT) AS guests, count(*) AS bookings FROM stays
WHERE check_in BETWEEN DATE '2024-09-01' AND DATE '2024-09-30'
  AND check_out BETWEEN DATE '2024-09-01' AND DATE '2024-09-30'
