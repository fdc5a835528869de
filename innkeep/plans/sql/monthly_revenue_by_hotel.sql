-- with: stays
SELECT hotel_id, CAST(date_trunc('month', check_in) AS DATE) AS month, count(*) AS stays,
       CAST(sum(total) AS DECIMAL(18,2)) AS revenue
FROM booking_total WHERE date_trunc('month', check_in) = date_trunc('month', check_out) GROUP BY 1, 2
