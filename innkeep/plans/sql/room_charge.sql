-- with: stays
SELECT seq, booking_code, nights, applied_percent, room_charge FROM booking_total
