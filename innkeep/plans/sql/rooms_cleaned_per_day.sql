SELECT day, count(*) AS rooms_cleaned FROM (SELECT DISTINCT * FROM cleaning_shift
  WHERE rtrim(employee_id) = 'CLDMIJ87B04P985I' AND day BETWEEN DATE '2024-01-01' AND DATE '2024-03-31') GROUP BY day
