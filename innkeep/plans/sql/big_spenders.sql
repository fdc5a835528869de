-- with: stays
SELECT DISTINCT first_name, last_name FROM guest g
WHERE EXISTS (SELECT 1 FROM booking_total t WHERE t.guest_id = rtrim(g.guest_id) AND t.total > 1000)
