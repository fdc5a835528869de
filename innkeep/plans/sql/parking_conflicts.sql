-- with: parking_stays
SELECT a.seq AS seq_a, b.seq AS seq_b, a.hotel_id, a.spot FROM ps a JOIN ps b
  ON a.hotel_id = b.hotel_id AND a.spot = b.spot AND a.seq < b.seq AND a.code <> b.code
  AND a.check_in <= b.check_out AND b.check_in <= a.check_out
