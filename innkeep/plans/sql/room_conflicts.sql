WITH r AS (SELECT DISTINCT seq, booking_code, rtrim(booking_code) AS code, hotel_id, room_no, check_in, check_out
  FROM booking WHERE check_in IS NOT NULL AND check_out IS NOT NULL)
SELECT a.seq, a.booking_code, a.hotel_id, a.room_no, a.check_in, a.check_out FROM r a
WHERE EXISTS (SELECT 1 FROM r b WHERE b.hotel_id = a.hotel_id AND b.room_no = a.room_no AND b.code <> a.code
  AND a.check_in <= b.check_out AND b.check_in <= a.check_out)
