-- with: stays
SELECT g.first_name, g.last_name, s.booking_code FROM stays s JOIN guest g ON rtrim(g.guest_id) = rtrim(s.guest_id)
WHERE s.code IN (SELECT rtrim(booking_code) FROM parking) AND s.code IN (SELECT rtrim(booking_code) FROM dining)
ORDER BY g.last_name
