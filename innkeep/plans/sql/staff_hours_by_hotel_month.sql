-- with: stays
SELECT h.hotel_id, h.month, h.role, h.shifts, h.hours, h.holders, s.nights_sold,
       h.hours / s.nights_sold AS hours_per_night_sold
FROM (
  SELECT hotel_id, CAST(date_trunc('month', day) AS DATE) AS month, 'receptionist' AS role, count(*) AS shifts,
         CAST(count(*) * 6 AS BIGINT) AS hours, count(DISTINCT rtrim(employee_id)) AS holders
  FROM (SELECT DISTINCT seq, hotel_id, day, employee_id FROM reception_shift) GROUP BY 1, 2
  UNION ALL
  SELECT hotel_id, CAST(date_trunc('month', day) AS DATE) AS month, 'cleaner' AS role, count(*) AS shifts,
         CAST(count(*) AS BIGINT) AS hours, count(DISTINCT rtrim(employee_id)) AS holders
  FROM (SELECT DISTINCT seq, hotel_id, day, employee_id FROM cleaning_shift) GROUP BY 1, 2
) h LEFT JOIN (
  -- one row per night sold
  SELECT hotel_id, CAST(date_trunc('month', check_in + CAST(k AS INTEGER)) AS DATE) AS month, count(*) AS nights_sold
  FROM (SELECT hotel_id, check_in, unnest(range(0, nights)) AS k FROM stays)
  GROUP BY 1, 2
) s ON s.hotel_id = h.hotel_id AND s.month = h.month
