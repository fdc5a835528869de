-- with: stays
SELECT seq, booking_code, hotel_id, check_in, check_out, total FROM booking_total
WHERE date_trunc('month', check_in) <> date_trunc('month', check_out)
