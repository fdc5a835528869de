SELECT 'discount' AS table_name, 'check' AS rule, 'percent' AS detail, CAST(offer_code AS VARCHAR) AS row_key FROM discount WHERE NOT coalesce(percent > 0 AND percent < 100, TRUE)
UNION ALL
SELECT 'promotion' AS table_name, 'check' AS rule, 'percent' AS detail, CAST(promo_date AS VARCHAR) AS row_key FROM promotion WHERE NOT coalesce(percent > 0 AND percent < 100, TRUE)
UNION ALL
SELECT 'staff_role' AS table_name, 'check' AS rule, 'salary' AS detail, CAST(employee_id AS VARCHAR) || '|' || CAST(role AS VARCHAR) AS row_key FROM staff_role WHERE NOT coalesce(CASE WHEN role IN ('manager','cleaner') THEN salary BETWEEN 0 AND 999999 END, TRUE)
UNION ALL
SELECT 'room' AS table_name, 'check' AS rule, 'room_no' AS detail, CAST(hotel_id AS VARCHAR) || '|' || CAST(room_no AS VARCHAR) AS row_key FROM room WHERE NOT coalesce(room_no > 0, TRUE)
UNION ALL
SELECT 'room' AS table_name, 'check' AS rule, 'beds' AS detail, CAST(hotel_id AS VARCHAR) || '|' || CAST(room_no AS VARCHAR) AS row_key FROM room WHERE NOT coalesce(beds > 0, TRUE)
UNION ALL
SELECT 'room' AS table_name, 'check' AS rule, 'nightly_rate' AS detail, CAST(hotel_id AS VARCHAR) || '|' || CAST(room_no AS VARCHAR) AS row_key FROM room WHERE NOT coalesce(nightly_rate >= 0, TRUE)
UNION ALL
SELECT 'room' AS table_name, 'check' AS rule, 'deposit' AS detail, CAST(hotel_id AS VARCHAR) || '|' || CAST(room_no AS VARCHAR) AS row_key FROM room WHERE NOT coalesce(deposit BETWEEN 0 AND 1000, TRUE)
UNION ALL
SELECT 'booking' AS table_name, 'check' AS rule, 'check_in<check_out' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM booking) WHERE NOT coalesce(check_in < check_out, TRUE)
UNION ALL
SELECT 'booking' AS table_name, 'check' AS rule, 'guests' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM booking) WHERE NOT coalesce(guests > 0, TRUE)
UNION ALL
SELECT 'booking' AS table_name, 'check' AS rule, 'total' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM booking) WHERE NOT coalesce(total >= 0, TRUE)
UNION ALL
SELECT 'parking' AS table_name, 'check' AS rule, 'spot' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM parking) WHERE NOT coalesce(spot > 0, TRUE)
UNION ALL
SELECT 'parking' AS table_name, 'check' AS rule, 'daily_rate' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM parking) WHERE NOT coalesce(daily_rate >= 0, TRUE)
UNION ALL
SELECT 'dining' AS table_name, 'check' AS rule, 'seats' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM dining) WHERE NOT coalesce(seats > 0, TRUE)
UNION ALL
SELECT 'dining' AS table_name, 'check' AS rule, 'cover_price' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM dining) WHERE NOT coalesce(cover_price >= 0, TRUE)
UNION ALL
SELECT 'reception_shift' AS table_name, 'check' AS rule, 'hourly_rate' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM reception_shift) WHERE NOT coalesce(hourly_rate >= 0, TRUE)
UNION ALL
SELECT 'cleaning_shift' AS table_name, 'check' AS rule, 'hourly_rate' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM cleaning_shift) WHERE NOT coalesce(hourly_rate >= 0, TRUE)
