-- with: sitting
SELECT a.seq AS seq_a, b.seq AS seq_b, a.hotel_id, a.day, a.table_no, CAST(abs(a.sitting_s - b.sitting_s) AS INTEGER) AS gap_s
FROM ds a JOIN ds b ON a.hotel_id = b.hotel_id AND a.day = b.day AND a.table_no = b.table_no AND a.seq < b.seq
  AND a.sitting_s <> b.sitting_s AND abs(a.sitting_s - b.sitting_s) <= 10800
