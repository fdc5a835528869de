SELECT 'staff_role' AS table_name, 'foreign_key' AS rule, 'employee_id' AS detail, CAST(c.employee_id AS VARCHAR) || '|' || CAST(c.role AS VARCHAR) AS row_key FROM staff_role c WHERE c.employee_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employee p WHERE rtrim(p.employee_id) = rtrim(c.employee_id))
UNION ALL
SELECT 'staff_role' AS table_name, 'foreign_key' AS rule, 'manager_id' AS detail, CAST(c.employee_id AS VARCHAR) || '|' || CAST(c.role AS VARCHAR) AS row_key FROM staff_role c WHERE c.manager_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staff_role p WHERE rtrim(p.employee_id) = rtrim(c.manager_id) AND p.role = 'manager')
UNION ALL
SELECT 'guest' AS table_name, 'foreign_key' AS rule, 'offer_code' AS detail, CAST(c.guest_id AS VARCHAR) AS row_key FROM guest c WHERE c.offer_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM discount p WHERE rtrim(p.offer_code) = rtrim(c.offer_code))
UNION ALL
SELECT 'booking' AS table_name, 'foreign_key' AS rule, 'hotel_id+room_no' AS detail, CAST(c.seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM booking) c WHERE c.hotel_id IS NOT NULL AND c.room_no IS NOT NULL AND NOT EXISTS (SELECT 1 FROM room p WHERE p.hotel_id = c.hotel_id AND p.room_no = c.room_no)
UNION ALL
SELECT 'booking' AS table_name, 'foreign_key' AS rule, 'promo_date' AS detail, CAST(c.seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM booking) c WHERE c.promo_date IS NOT NULL AND NOT EXISTS (SELECT 1 FROM promotion p WHERE p.promo_date = c.promo_date)
UNION ALL
SELECT 'booking' AS table_name, 'foreign_key' AS rule, 'guest_id' AS detail, CAST(c.seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM booking) c WHERE c.guest_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM guest p WHERE rtrim(p.guest_id) = rtrim(c.guest_id))
UNION ALL
SELECT 'parking' AS table_name, 'foreign_key' AS rule, 'booking_code' AS detail, CAST(c.seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM parking) c WHERE c.booking_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM booking p WHERE rtrim(p.booking_code) = rtrim(c.booking_code))
UNION ALL
SELECT 'dining' AS table_name, 'foreign_key' AS rule, 'booking_code' AS detail, CAST(c.seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM dining) c WHERE c.booking_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM booking p WHERE rtrim(p.booking_code) = rtrim(c.booking_code))
UNION ALL
SELECT 'reception_shift' AS table_name, 'foreign_key' AS rule, 'employee_id' AS detail, CAST(c.seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM reception_shift) c WHERE c.employee_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staff_role p WHERE rtrim(p.employee_id) = rtrim(c.employee_id) AND p.role = 'receptionist')
UNION ALL
SELECT 'reception_shift' AS table_name, 'foreign_key' AS rule, 'substitute_id' AS detail, CAST(c.seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM reception_shift) c WHERE c.substitute_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staff_role p WHERE rtrim(p.employee_id) = rtrim(c.substitute_id) AND p.role = 'receptionist')
UNION ALL
SELECT 'cleaning_shift' AS table_name, 'foreign_key' AS rule, 'hotel_id+room_no' AS detail, CAST(c.seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM cleaning_shift) c WHERE c.hotel_id IS NOT NULL AND c.room_no IS NOT NULL AND NOT EXISTS (SELECT 1 FROM room p WHERE p.hotel_id = c.hotel_id AND p.room_no = c.room_no)
UNION ALL
SELECT 'cleaning_shift' AS table_name, 'foreign_key' AS rule, 'employee_id' AS detail, CAST(c.seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM cleaning_shift) c WHERE c.employee_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staff_role p WHERE rtrim(p.employee_id) = rtrim(c.employee_id) AND p.role = 'cleaner')
UNION ALL
SELECT 'cleaning_shift' AS table_name, 'foreign_key' AS rule, 'substitute_id' AS detail, CAST(c.seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM cleaning_shift) c WHERE c.substitute_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staff_role p WHERE rtrim(p.employee_id) = rtrim(c.substitute_id) AND p.role = 'cleaner')
