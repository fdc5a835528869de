-- with: stays
SELECT seq, booking_code, hotel_id, room_no, check_in, check_out, guests, guest_id,
       room_charge, parking_charge, dining_charge, total
FROM booking_total
