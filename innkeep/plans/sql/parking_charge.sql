-- with: stays
SELECT seq, booking_code, spots, parking_charge FROM booking_total
