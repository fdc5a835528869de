-- with: stays
SELECT check_in, check_out, total, hotel_id, room_no, booking_code FROM booking_total
WHERE guest_id = '09641966383' ORDER BY check_in, booking_code
