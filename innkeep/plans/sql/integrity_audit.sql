-- with: sitting
SELECT DISTINCT * FROM (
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
UNION ALL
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
UNION ALL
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
UNION ALL
SELECT 'reception_shift' AS table_name, 'domain' AS rule, 'slot' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM reception_shift) WHERE slot IS NOT NULL AND slot NOT IN ('morning','afternoon','evening','night')
UNION ALL
SELECT 'staff_role', 'domain', 'role', CAST(employee_id AS VARCHAR) || '|' || CAST(role AS VARCHAR) FROM staff_role WHERE role IS NOT NULL AND role NOT IN ('manager','receptionist','cleaner')
UNION ALL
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
UNION ALL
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
)
