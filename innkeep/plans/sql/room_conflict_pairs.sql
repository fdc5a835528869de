WITH r AS (SELECT DISTINCT seq, rtrim(booking_code) AS code, hotel_id, room_no, check_in, check_out
  FROM booking WHERE check_in IS NOT NULL AND check_out IS NOT NULL)
SELECT a.seq AS seq_a, b.seq AS seq_b, a.hotel_id, a.room_no,
       CAST(greatest(least(a.check_out, b.check_out) - greatest(a.check_in, b.check_in) + 1, 0) AS INTEGER) AS shared_days
FROM r a JOIN r b ON a.hotel_id = b.hotel_id AND a.room_no = b.room_no AND a.seq < b.seq AND a.code <> b.code
  AND a.check_in <= b.check_out AND b.check_in <= a.check_out
