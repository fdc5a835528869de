-- with: stays
SELECT hotel_id, month, rooms, available_nights, nights_sold,
       nights_sold / available_nights AS occupancy,
       CAST(revenue_cents / 100 AS DECIMAL(18,2)) AS room_revenue,
       CAST(floor((revenue_cents * 2 + available_nights) / (available_nights * 2)) / 100 AS DECIMAL(18,2)) AS revpar
FROM (
  SELECT n.hotel_id, n.month, r.rooms, r.rooms * day(last_day(n.month)) AS available_nights,
         n.nights_sold, n.revenue_cents
  FROM (
    -- one row per night sold; night k of a stay carries the cents between the shares of k and k + 1 nights
    SELECT hotel_id, CAST(date_trunc('month', check_in + CAST(k AS INTEGER)) AS DATE) AS month, count(*) AS nights_sold,
           CAST(sum(floor(c * (k + 1) / nights) - floor(c * k / nights)) AS BIGINT) AS revenue_cents
    FROM (SELECT hotel_id, check_in, nights, CAST(room_charge * 100 AS BIGINT) AS c,
                 unnest(range(0, nights)) AS k FROM charged)
    GROUP BY 1, 2
  ) n JOIN (SELECT hotel_id, count(*) AS rooms FROM room GROUP BY 1) r USING (hotel_id)
)
