SELECT s.employee_id, count(c.seq) AS rooms,
       CAST(s.salary + coalesce(sum(c.hourly_rate), 0) AS DECIMAL(18,2)) AS salary
FROM staff_role s LEFT JOIN (SELECT DISTINCT * FROM cleaning_shift WHERE hourly_rate IS NOT NULL) c
  ON rtrim(c.employee_id) = rtrim(s.employee_id)
WHERE s.role = 'cleaner' GROUP BY s.employee_id, s.role, s.salary
