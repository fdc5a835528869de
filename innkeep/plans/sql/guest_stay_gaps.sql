-- with: stays
SELECT rtrim(guest_id) AS guest_id, seq, booking_code, hotel_id, check_in, check_out,
       lag(check_out) OVER w AS previous_check_out,
       CAST(check_in - lag(check_out) OVER w AS INTEGER) AS gap_days
FROM stays WHERE guest_id IS NOT NULL
WINDOW w AS (PARTITION BY rtrim(guest_id) ORDER BY check_in, seq)
