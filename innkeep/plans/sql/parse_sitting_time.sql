-- with: sitting
SELECT seq, sitting_time, CAST(sitting_s AS INTEGER) AS sitting_s, sitting_s IS NOT NULL AS readable FROM ds
