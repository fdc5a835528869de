-- with: sitting
SELECT 'employee' AS table_name, 'unique' AS rule, 'employee_id' AS detail, rk AS row_key FROM (SELECT CAST(employee_id AS VARCHAR) AS rk, rtrim(employee_id) AS k0, count(*) OVER (PARTITION BY k0) AS n FROM employee) WHERE k0 IS NOT NULL AND n > 1
UNION ALL
SELECT 'staff_role' AS table_name, 'unique' AS rule, 'employee_id+role' AS detail, rk AS row_key FROM (SELECT CAST(employee_id AS VARCHAR) || '|' || CAST(role AS VARCHAR) AS rk, rtrim(employee_id) AS k0, role AS k1, count(*) OVER (PARTITION BY k0, k1) AS n FROM staff_role) WHERE k0 IS NOT NULL AND k1 IS NOT NULL AND n > 1
UNION ALL
SELECT 'discount' AS table_name, 'unique' AS rule, 'offer_code' AS detail, rk AS row_key FROM (SELECT CAST(offer_code AS VARCHAR) AS rk, rtrim(offer_code) AS k0, count(*) OVER (PARTITION BY k0) AS n FROM discount) WHERE k0 IS NOT NULL AND n > 1
UNION ALL
SELECT 'guest' AS table_name, 'unique' AS rule, 'guest_id' AS detail, rk AS row_key FROM (SELECT CAST(guest_id AS VARCHAR) AS rk, rtrim(guest_id) AS k0, count(*) OVER (PARTITION BY k0) AS n FROM guest) WHERE k0 IS NOT NULL AND n > 1
UNION ALL
SELECT 'guest' AS table_name, 'unique' AS rule, 'offer_code' AS detail, rk AS row_key FROM (SELECT CAST(guest_id AS VARCHAR) AS rk, rtrim(offer_code) AS k0, count(*) OVER (PARTITION BY k0) AS n FROM guest) WHERE k0 IS NOT NULL AND n > 1
UNION ALL
SELECT 'room' AS table_name, 'unique' AS rule, 'hotel_id+room_no' AS detail, rk AS row_key FROM (SELECT CAST(hotel_id AS VARCHAR) || '|' || CAST(room_no AS VARCHAR) AS rk, hotel_id AS k0, room_no AS k1, count(*) OVER (PARTITION BY k0, k1) AS n FROM room) WHERE k0 IS NOT NULL AND k1 IS NOT NULL AND n > 1
UNION ALL
SELECT 'promotion' AS table_name, 'unique' AS rule, 'promo_date' AS detail, rk AS row_key FROM (SELECT CAST(promo_date AS VARCHAR) AS rk, promo_date AS k0, count(*) OVER (PARTITION BY k0) AS n FROM promotion) WHERE k0 IS NOT NULL AND n > 1
UNION ALL
SELECT 'booking' AS table_name, 'unique' AS rule, 'hotel_id+check_in+check_out+room_no' AS detail, rk AS row_key FROM (SELECT CAST(seq AS VARCHAR) AS rk, hotel_id AS k0, check_in AS k1, check_out AS k2, room_no AS k3, count(*) OVER (PARTITION BY k0, k1, k2, k3) AS n FROM (SELECT DISTINCT * FROM booking)) WHERE k0 IS NOT NULL AND k1 IS NOT NULL AND k2 IS NOT NULL AND k3 IS NOT NULL AND n > 1
UNION ALL
SELECT 'booking' AS table_name, 'unique' AS rule, 'booking_code' AS detail, rk AS row_key FROM (SELECT CAST(seq AS VARCHAR) AS rk, rtrim(booking_code) AS k0, count(*) OVER (PARTITION BY k0) AS n FROM (SELECT DISTINCT * FROM booking)) WHERE k0 IS NOT NULL AND n > 1
UNION ALL
SELECT 'parking' AS table_name, 'unique' AS rule, 'spot+booking_code' AS detail, rk AS row_key FROM (SELECT CAST(seq AS VARCHAR) AS rk, spot AS k0, rtrim(booking_code) AS k1, count(*) OVER (PARTITION BY k0, k1) AS n FROM (SELECT DISTINCT * FROM parking)) WHERE k0 IS NOT NULL AND k1 IS NOT NULL AND n > 1
UNION ALL
SELECT 'dining' AS table_name, 'unique' AS rule, 'hotel_id+day+sitting_time+table_no' AS detail, rk AS row_key FROM (SELECT CAST(seq AS VARCHAR) AS rk, hotel_id AS k0, day AS k1, sitting_s AS k2, table_no AS k3, count(*) OVER (PARTITION BY k0, k1, k2, k3) AS n FROM ds) WHERE k0 IS NOT NULL AND k1 IS NOT NULL AND k2 IS NOT NULL AND k3 IS NOT NULL AND n > 1
UNION ALL
SELECT 'reception_shift' AS table_name, 'unique' AS rule, 'hotel_id+day+slot' AS detail, rk AS row_key FROM (SELECT CAST(seq AS VARCHAR) AS rk, hotel_id AS k0, day AS k1, slot AS k2, count(*) OVER (PARTITION BY k0, k1, k2) AS n FROM (SELECT DISTINCT * FROM reception_shift)) WHERE k0 IS NOT NULL AND k1 IS NOT NULL AND k2 IS NOT NULL AND n > 1
UNION ALL
SELECT 'cleaning_shift' AS table_name, 'unique' AS rule, 'hotel_id+day+room_no' AS detail, rk AS row_key FROM (SELECT CAST(seq AS VARCHAR) AS rk, hotel_id AS k0, day AS k1, room_no AS k2, count(*) OVER (PARTITION BY k0, k1, k2) AS n FROM (SELECT DISTINCT * FROM cleaning_shift)) WHERE k0 IS NOT NULL AND k1 IS NOT NULL AND k2 IS NOT NULL AND n > 1
