SELECT s.employee_id, s.role, CAST(date_trunc('month', r.day) AS DATE) AS month, count(*) AS shifts,
       CAST(sum(6 * r.hourly_rate) AS DECIMAL(18,2)) AS pay
FROM staff_role s JOIN (SELECT DISTINCT * FROM reception_shift WHERE hourly_rate IS NOT NULL) r
  ON rtrim(r.employee_id) = rtrim(s.employee_id)
WHERE s.role = 'receptionist' GROUP BY 1, 2, 3
UNION ALL
SELECT s.employee_id, s.role, CAST(date_trunc('month', c.day) AS DATE) AS month, count(*) AS shifts,
       CAST(sum(c.hourly_rate) AS DECIMAL(18,2)) AS pay
FROM staff_role s JOIN (SELECT DISTINCT * FROM cleaning_shift WHERE hourly_rate IS NOT NULL) c
  ON rtrim(c.employee_id) = rtrim(s.employee_id)
WHERE s.role = 'cleaner' GROUP BY 1, 2, 3
