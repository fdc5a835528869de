-- with: stays
SELECT guest_id, count(*) AS stays, CAST(sum(nights) AS BIGINT) AS nights, CAST(sum(total) AS DECIMAL(18,2)) AS spend,
       min(check_in) AS first_check_in, max(check_out) AS last_check_out
FROM booking_total GROUP BY guest_id
