-- with: parking_stays
SELECT a.seq AS seq_existing, b.seq AS seq_new, a.hotel_id, a.spot FROM ps a JOIN ps b
  ON a.hotel_id = b.hotel_id AND a.spot = b.spot AND a.seq < b.seq AND a.code <> b.code
  AND (a.check_in BETWEEN b.check_in AND b.check_out OR a.check_out BETWEEN b.check_in AND b.check_out)
