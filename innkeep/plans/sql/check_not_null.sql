SELECT 'employee' AS table_name, 'not_null' AS rule, 'employee_id' AS detail, CAST(employee_id AS VARCHAR) AS row_key FROM employee WHERE employee_id IS NULL
UNION ALL
SELECT 'employee' AS table_name, 'not_null' AS rule, 'first_name' AS detail, CAST(employee_id AS VARCHAR) AS row_key FROM employee WHERE first_name IS NULL
UNION ALL
SELECT 'employee' AS table_name, 'not_null' AS rule, 'last_name' AS detail, CAST(employee_id AS VARCHAR) AS row_key FROM employee WHERE last_name IS NULL
UNION ALL
SELECT 'room' AS table_name, 'not_null' AS rule, 'hotel_id' AS detail, CAST(hotel_id AS VARCHAR) || '|' || CAST(room_no AS VARCHAR) AS row_key FROM room WHERE hotel_id IS NULL
UNION ALL
SELECT 'room' AS table_name, 'not_null' AS rule, 'room_no' AS detail, CAST(hotel_id AS VARCHAR) || '|' || CAST(room_no AS VARCHAR) AS row_key FROM room WHERE room_no IS NULL
UNION ALL
SELECT 'room' AS table_name, 'not_null' AS rule, 'beds' AS detail, CAST(hotel_id AS VARCHAR) || '|' || CAST(room_no AS VARCHAR) AS row_key FROM room WHERE beds IS NULL
UNION ALL
SELECT 'room' AS table_name, 'not_null' AS rule, 'nightly_rate' AS detail, CAST(hotel_id AS VARCHAR) || '|' || CAST(room_no AS VARCHAR) AS row_key FROM room WHERE nightly_rate IS NULL
UNION ALL
SELECT 'room' AS table_name, 'not_null' AS rule, 'deposit' AS detail, CAST(hotel_id AS VARCHAR) || '|' || CAST(room_no AS VARCHAR) AS row_key FROM room WHERE deposit IS NULL
UNION ALL
SELECT 'promotion' AS table_name, 'not_null' AS rule, 'promo_date' AS detail, CAST(promo_date AS VARCHAR) AS row_key FROM promotion WHERE promo_date IS NULL
UNION ALL
SELECT 'promotion' AS table_name, 'not_null' AS rule, 'percent' AS detail, CAST(promo_date AS VARCHAR) AS row_key FROM promotion WHERE percent IS NULL
UNION ALL
SELECT 'promotion' AS table_name, 'not_null' AS rule, 'title' AS detail, CAST(promo_date AS VARCHAR) AS row_key FROM promotion WHERE title IS NULL
UNION ALL
SELECT 'staff_role' AS table_name, 'not_null' AS rule, 'employee_id' AS detail, CAST(employee_id AS VARCHAR) || '|' || CAST(role AS VARCHAR) AS row_key FROM staff_role WHERE employee_id IS NULL
UNION ALL
SELECT 'staff_role' AS table_name, 'not_null' AS rule, 'role' AS detail, CAST(employee_id AS VARCHAR) || '|' || CAST(role AS VARCHAR) AS row_key FROM staff_role WHERE role IS NULL
UNION ALL
SELECT 'staff_role' AS table_name, 'not_null' AS rule, 'first_name' AS detail, CAST(employee_id AS VARCHAR) || '|' || CAST(role AS VARCHAR) AS row_key FROM staff_role WHERE first_name IS NULL
UNION ALL
SELECT 'staff_role' AS table_name, 'not_null' AS rule, 'last_name' AS detail, CAST(employee_id AS VARCHAR) || '|' || CAST(role AS VARCHAR) AS row_key FROM staff_role WHERE last_name IS NULL
UNION ALL
SELECT 'staff_role' AS table_name, 'not_null' AS rule, 'salary' AS detail, CAST(employee_id AS VARCHAR) || '|' || CAST(role AS VARCHAR) AS row_key FROM staff_role WHERE salary IS NULL
UNION ALL
SELECT 'staff_role' AS table_name, 'not_null' AS rule, 'hotel_id' AS detail, CAST(employee_id AS VARCHAR) || '|' || CAST(role AS VARCHAR) AS row_key FROM staff_role WHERE hotel_id IS NULL
UNION ALL
SELECT 'discount' AS table_name, 'not_null' AS rule, 'offer_code' AS detail, CAST(offer_code AS VARCHAR) AS row_key FROM discount WHERE offer_code IS NULL
UNION ALL
SELECT 'discount' AS table_name, 'not_null' AS rule, 'percent' AS detail, CAST(offer_code AS VARCHAR) AS row_key FROM discount WHERE percent IS NULL
UNION ALL
SELECT 'guest' AS table_name, 'not_null' AS rule, 'guest_id' AS detail, CAST(guest_id AS VARCHAR) AS row_key FROM guest WHERE guest_id IS NULL
UNION ALL
SELECT 'guest' AS table_name, 'not_null' AS rule, 'first_name' AS detail, CAST(guest_id AS VARCHAR) AS row_key FROM guest WHERE first_name IS NULL
UNION ALL
SELECT 'guest' AS table_name, 'not_null' AS rule, 'last_name' AS detail, CAST(guest_id AS VARCHAR) AS row_key FROM guest WHERE last_name IS NULL
UNION ALL
SELECT 'booking' AS table_name, 'not_null' AS rule, 'seq' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM booking) WHERE seq IS NULL
UNION ALL
SELECT 'booking' AS table_name, 'not_null' AS rule, 'requested_at' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM booking) WHERE requested_at IS NULL
UNION ALL
SELECT 'booking' AS table_name, 'not_null' AS rule, 'booking_code' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM booking) WHERE booking_code IS NULL
UNION ALL
SELECT 'booking' AS table_name, 'not_null' AS rule, 'hotel_id' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM booking) WHERE hotel_id IS NULL
UNION ALL
SELECT 'booking' AS table_name, 'not_null' AS rule, 'check_in' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM booking) WHERE check_in IS NULL
UNION ALL
SELECT 'booking' AS table_name, 'not_null' AS rule, 'check_out' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM booking) WHERE check_out IS NULL
UNION ALL
SELECT 'booking' AS table_name, 'not_null' AS rule, 'room_no' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM booking) WHERE room_no IS NULL
UNION ALL
SELECT 'booking' AS table_name, 'not_null' AS rule, 'guests' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM booking) WHERE guests IS NULL
UNION ALL
SELECT 'booking' AS table_name, 'not_null' AS rule, 'total' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM booking) WHERE total IS NULL
UNION ALL
SELECT 'booking' AS table_name, 'not_null' AS rule, 'guest_id' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM booking) WHERE guest_id IS NULL
UNION ALL
SELECT 'parking' AS table_name, 'not_null' AS rule, 'seq' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM parking) WHERE seq IS NULL
UNION ALL
SELECT 'parking' AS table_name, 'not_null' AS rule, 'requested_at' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM parking) WHERE requested_at IS NULL
UNION ALL
SELECT 'parking' AS table_name, 'not_null' AS rule, 'hotel_id' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM parking) WHERE hotel_id IS NULL
UNION ALL
SELECT 'parking' AS table_name, 'not_null' AS rule, 'spot' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM parking) WHERE spot IS NULL
UNION ALL
SELECT 'parking' AS table_name, 'not_null' AS rule, 'booking_code' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM parking) WHERE booking_code IS NULL
UNION ALL
SELECT 'dining' AS table_name, 'not_null' AS rule, 'seq' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM dining) WHERE seq IS NULL
UNION ALL
SELECT 'dining' AS table_name, 'not_null' AS rule, 'requested_at' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM dining) WHERE requested_at IS NULL
UNION ALL
SELECT 'dining' AS table_name, 'not_null' AS rule, 'hotel_id' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM dining) WHERE hotel_id IS NULL
UNION ALL
SELECT 'dining' AS table_name, 'not_null' AS rule, 'day' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM dining) WHERE day IS NULL
UNION ALL
SELECT 'dining' AS table_name, 'not_null' AS rule, 'sitting_time' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM dining) WHERE sitting_time IS NULL
UNION ALL
SELECT 'dining' AS table_name, 'not_null' AS rule, 'table_no' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM dining) WHERE table_no IS NULL
UNION ALL
SELECT 'dining' AS table_name, 'not_null' AS rule, 'seats' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM dining) WHERE seats IS NULL
UNION ALL
SELECT 'dining' AS table_name, 'not_null' AS rule, 'booking_code' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM dining) WHERE booking_code IS NULL
UNION ALL
SELECT 'reception_shift' AS table_name, 'not_null' AS rule, 'seq' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM reception_shift) WHERE seq IS NULL
UNION ALL
SELECT 'reception_shift' AS table_name, 'not_null' AS rule, 'requested_at' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM reception_shift) WHERE requested_at IS NULL
UNION ALL
SELECT 'reception_shift' AS table_name, 'not_null' AS rule, 'hotel_id' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM reception_shift) WHERE hotel_id IS NULL
UNION ALL
SELECT 'reception_shift' AS table_name, 'not_null' AS rule, 'day' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM reception_shift) WHERE day IS NULL
UNION ALL
SELECT 'reception_shift' AS table_name, 'not_null' AS rule, 'slot' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM reception_shift) WHERE slot IS NULL
UNION ALL
SELECT 'reception_shift' AS table_name, 'not_null' AS rule, 'employee_id' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM reception_shift) WHERE employee_id IS NULL
UNION ALL
SELECT 'cleaning_shift' AS table_name, 'not_null' AS rule, 'seq' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM cleaning_shift) WHERE seq IS NULL
UNION ALL
SELECT 'cleaning_shift' AS table_name, 'not_null' AS rule, 'requested_at' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM cleaning_shift) WHERE requested_at IS NULL
UNION ALL
SELECT 'cleaning_shift' AS table_name, 'not_null' AS rule, 'hotel_id' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM cleaning_shift) WHERE hotel_id IS NULL
UNION ALL
SELECT 'cleaning_shift' AS table_name, 'not_null' AS rule, 'day' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM cleaning_shift) WHERE day IS NULL
UNION ALL
SELECT 'cleaning_shift' AS table_name, 'not_null' AS rule, 'room_no' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM cleaning_shift) WHERE room_no IS NULL
UNION ALL
SELECT 'cleaning_shift' AS table_name, 'not_null' AS rule, 'hourly_rate' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM cleaning_shift) WHERE hourly_rate IS NULL
UNION ALL
SELECT 'cleaning_shift' AS table_name, 'not_null' AS rule, 'employee_id' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM cleaning_shift) WHERE employee_id IS NULL
UNION ALL
SELECT 'staff_role', 'not_null', 'manager_id', CAST(employee_id AS VARCHAR) || '|' || CAST(role AS VARCHAR) FROM staff_role WHERE manager_id IS NULL AND role <> 'manager'
