-- Shared CTE prefix: priced stays with discounts and room charge (exact cents).
WITH first_req AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT b.*, row_number() OVER (PARTITION BY rtrim(booking_code) ORDER BY seq) AS rn FROM booking b
  ) WHERE rn = 1
), stays AS (
  SELECT f.*, rtrim(f.booking_code) AS code, r.nightly_rate, r.beds,
         CAST(f.check_out - f.check_in AS INTEGER) AS nights
  FROM first_req f JOIN room r USING (hotel_id, room_no)
  WHERE f.check_out > f.check_in
), offers AS (
  SELECT rtrim(g.guest_id) AS gid, CAST(d.percent AS INTEGER) AS offer_percent
  FROM guest g JOIN discount d ON rtrim(g.offer_code) = rtrim(d.offer_code)
), disc AS (
  SELECT s.*, CAST(p.percent AS INTEGER) AS promo_percent, o.offer_percent,
         CASE WHEN p.percent IS NULL AND o.offer_percent IS NULL THEN 0
              WHEN p.percent IS NULL THEN o.offer_percent
              WHEN o.offer_percent IS NULL THEN p.percent
              ELSE greatest(p.percent, o.offer_percent) END AS applied_percent,
         CAST(round(s.nightly_rate * 100) AS BIGINT) * s.nights AS base_cents
  FROM stays s
  LEFT JOIN offers o ON o.gid = rtrim(s.guest_id)
  LEFT JOIN promotion p ON p.promo_date = s.promo_date
), priced AS (
  SELECT d.*,
         CAST(CASE WHEN base_cents * (100 - applied_percent) >= 0
                   THEN (base_cents * (100 - applied_percent) + 50) // 100
                   ELSE -((-(base_cents * (100 - applied_percent)) + 50) // 100) END AS DECIMAL(18,0))
           / 100 AS room_charge_raw
  FROM disc d
), charged AS (
  SELECT p.* EXCLUDE (room_charge_raw), CAST(room_charge_raw AS DECIMAL(18,2)) AS room_charge FROM priced p
), park AS (
  SELECT rtrim(booking_code) AS code, count(*) AS spots, sum(daily_rate) AS rate_sum
  FROM (SELECT DISTINCT * FROM parking) WHERE daily_rate IS NOT NULL GROUP BY 1
), dine AS (
  SELECT rtrim(booking_code) AS code, count(*) AS meals, sum(cover_price * seats) AS dining_sum
  FROM (SELECT DISTINCT * FROM dining) WHERE cover_price IS NOT NULL GROUP BY 1
), totals AS (
  SELECT c.*, coalesce(pk.spots, 0) AS spots, coalesce(dn.meals, 0) AS meals,
         CAST(coalesce(pk.rate_sum * c.nights, 0) AS DECIMAL(18,2)) AS parking_charge,
         CAST(coalesce(dn.dining_sum, 0) AS DECIMAL(18,2)) AS dining_charge
  FROM charged c LEFT JOIN park pk ON pk.code = c.code LEFT JOIN dine dn ON dn.code = c.code
), booking_total AS (
  SELECT seq, booking_code, hotel_id, room_no, check_in, check_out, guests, rtrim(guest_id) AS guest_id,
         room_charge, parking_charge, dining_charge,
         CAST(room_charge + parking_charge + dining_charge AS DECIMAL(18,2)) AS total,
         nights, promo_percent, offer_percent, applied_percent, promo_date, code, nightly_rate, spots, meals
  FROM totals
), applied AS (
  SELECT seq, code, guest_id, promo_date, check_in, check_out, booking_code, promo_percent, offer_percent,
         CASE WHEN offer_percent IS NOT NULL AND (promo_percent IS NULL OR offer_percent > promo_percent) THEN 'offer'
              WHEN promo_percent IS NOT NULL THEN 'promotion' ELSE 'none' END AS source,
         CASE WHEN promo_date IS NULL THEN NULL ELSE promo_date BETWEEN check_in AND check_out END AS promo_in_stay,
         CAST(CAST(nightly_rate AS DECIMAL(18,2)) * nights - room_charge AS DECIMAL(18,2)) AS saving
  FROM booking_total
)
