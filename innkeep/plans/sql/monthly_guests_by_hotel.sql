-- with: stays
SELECT hotel_id, CAST(date_trunc('month', check_in) AS DATE) AS month, count(*) AS bookings,
       CAST(sum(guests) AS BIGINT) AS guests
FROM stays WHERE date_trunc('month', check_in) = date_trunc('month', check_out) GROUP BY 1, 2
