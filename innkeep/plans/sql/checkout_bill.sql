-- with: stays
SELECT booking_code, total FROM booking_total
WHERE hotel_id = 1005 AND room_no = 209 AND check_in = DATE '2023-01-03' AND check_out = DATE '2023-01-04'
