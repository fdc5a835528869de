WITH RECURSIVE r AS (SELECT DISTINCT seq, rtrim(booking_code) AS code, hotel_id, room_no, check_in, check_out
  FROM booking WHERE check_in IS NOT NULL AND check_out IS NOT NULL),
e AS (SELECT a.seq AS s, b.seq AS t FROM r a JOIN r b ON a.hotel_id = b.hotel_id AND a.room_no = b.room_no
  AND a.seq <> b.seq AND a.code <> b.code AND a.check_in <= b.check_out AND b.check_in <= a.check_out),
reach(s, t) AS (SELECT s, t FROM e UNION SELECT reach.s, e.t FROM reach JOIN e ON reach.t = e.s),
comp AS (SELECT s AS seq, least(s, min(t)) AS group_seq FROM reach GROUP BY s)
SELECT seq, group_seq, count(*) OVER (PARTITION BY group_seq) AS size FROM comp
