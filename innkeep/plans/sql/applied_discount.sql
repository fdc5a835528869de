-- with: stays
SELECT seq, promo_percent, offer_percent, source, promo_in_stay, saving FROM applied
