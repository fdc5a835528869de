-- with: stays
SELECT CAST(sum(total) AS DECIMAL(18,2)) AS revenue FROM booking_total
WHERE check_in BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
  AND check_out BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
