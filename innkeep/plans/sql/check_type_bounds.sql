SELECT 'employee' AS table_name, 'length' AS rule, 'employee_id' AS detail, CAST(employee_id AS VARCHAR) AS row_key FROM employee WHERE length(rtrim(employee_id)) > 16
UNION ALL
SELECT 'employee' AS table_name, 'length' AS rule, 'first_name' AS detail, CAST(employee_id AS VARCHAR) AS row_key FROM employee WHERE length(first_name) > 30
UNION ALL
SELECT 'employee' AS table_name, 'length' AS rule, 'last_name' AS detail, CAST(employee_id AS VARCHAR) AS row_key FROM employee WHERE length(last_name) > 30
UNION ALL
SELECT 'staff_role' AS table_name, 'length' AS rule, 'employee_id' AS detail, CAST(employee_id AS VARCHAR) || '|' || CAST(role AS VARCHAR) AS row_key FROM staff_role WHERE length(rtrim(employee_id)) > 16
UNION ALL
SELECT 'staff_role' AS table_name, 'length' AS rule, 'first_name' AS detail, CAST(employee_id AS VARCHAR) || '|' || CAST(role AS VARCHAR) AS row_key FROM staff_role WHERE length(first_name) > 30
UNION ALL
SELECT 'staff_role' AS table_name, 'length' AS rule, 'last_name' AS detail, CAST(employee_id AS VARCHAR) || '|' || CAST(role AS VARCHAR) AS row_key FROM staff_role WHERE length(last_name) > 30
UNION ALL
SELECT 'staff_role' AS table_name, 'length' AS rule, 'manager_id' AS detail, CAST(employee_id AS VARCHAR) || '|' || CAST(role AS VARCHAR) AS row_key FROM staff_role WHERE length(rtrim(manager_id)) > 16
UNION ALL
SELECT 'discount' AS table_name, 'length' AS rule, 'offer_code' AS detail, CAST(offer_code AS VARCHAR) AS row_key FROM discount WHERE length(rtrim(offer_code)) > 5
UNION ALL
SELECT 'discount' AS table_name, 'length' AS rule, 'description' AS detail, CAST(offer_code AS VARCHAR) AS row_key FROM discount WHERE length(description) > 100
UNION ALL
SELECT 'guest' AS table_name, 'length' AS rule, 'guest_id' AS detail, CAST(guest_id AS VARCHAR) AS row_key FROM guest WHERE length(rtrim(guest_id)) > 16
UNION ALL
SELECT 'guest' AS table_name, 'length' AS rule, 'first_name' AS detail, CAST(guest_id AS VARCHAR) AS row_key FROM guest WHERE length(first_name) > 30
UNION ALL
SELECT 'guest' AS table_name, 'length' AS rule, 'last_name' AS detail, CAST(guest_id AS VARCHAR) AS row_key FROM guest WHERE length(last_name) > 30
UNION ALL
SELECT 'guest' AS table_name, 'length' AS rule, 'offer_code' AS detail, CAST(guest_id AS VARCHAR) AS row_key FROM guest WHERE length(rtrim(offer_code)) > 5
UNION ALL
SELECT 'promotion' AS table_name, 'length' AS rule, 'title' AS detail, CAST(promo_date AS VARCHAR) AS row_key FROM promotion WHERE length(title) > 50
UNION ALL
SELECT 'booking' AS table_name, 'length' AS rule, 'booking_code' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM booking) WHERE length(rtrim(booking_code)) > 8
UNION ALL
SELECT 'booking' AS table_name, 'length' AS rule, 'guest_id' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM booking) WHERE length(rtrim(guest_id)) > 16
UNION ALL
SELECT 'parking' AS table_name, 'length' AS rule, 'booking_code' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM parking) WHERE length(rtrim(booking_code)) > 8
UNION ALL
SELECT 'dining' AS table_name, 'length' AS rule, 'booking_code' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM dining) WHERE length(rtrim(booking_code)) > 8
UNION ALL
SELECT 'reception_shift' AS table_name, 'length' AS rule, 'slot' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM reception_shift) WHERE length(slot) > 10
UNION ALL
SELECT 'reception_shift' AS table_name, 'length' AS rule, 'employee_id' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM reception_shift) WHERE length(rtrim(employee_id)) > 16
UNION ALL
SELECT 'reception_shift' AS table_name, 'length' AS rule, 'substitute_id' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM reception_shift) WHERE length(rtrim(substitute_id)) > 16
UNION ALL
SELECT 'cleaning_shift' AS table_name, 'length' AS rule, 'employee_id' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM cleaning_shift) WHERE length(rtrim(employee_id)) > 16
UNION ALL
SELECT 'cleaning_shift' AS table_name, 'length' AS rule, 'substitute_id' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM cleaning_shift) WHERE length(rtrim(substitute_id)) > 16
