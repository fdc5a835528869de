-- with: stays
SELECT hotel_id, CAST(date_trunc('month', check_in) AS DATE) AS month, count(*) AS stays,
       count(*) FILTER (WHERE p) AS with_parking, count(*) FILTER (WHERE d) AS with_dining,
       count(*) FILTER (WHERE p AND d) AS with_both
FROM (SELECT s.*, s.code IN (SELECT rtrim(booking_code) FROM parking) AS p,
             s.code IN (SELECT rtrim(booking_code) FROM dining) AS d FROM stays s)
GROUP BY 1, 2
