-- with: stays
SELECT seq, booking_code, meals, dining_charge FROM booking_total
