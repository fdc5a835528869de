SELECT DISTINCT b.seq, b.booking_code, b.hotel_id, b.room_no, b.guests, r.beds
FROM booking b JOIN room r USING (hotel_id, room_no) WHERE b.guests > r.beds
