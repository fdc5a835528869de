SELECT s.employee_id, count(r.seq) AS shifts,
       CAST(s.salary + coalesce(6 * sum(r.hourly_rate), 0) AS DECIMAL(18,2)) AS salary
FROM staff_role s LEFT JOIN (SELECT DISTINCT * FROM reception_shift WHERE hourly_rate IS NOT NULL) r
  ON rtrim(r.employee_id) = rtrim(s.employee_id)
WHERE s.role = 'receptionist' GROUP BY s.employee_id, s.role, s.salary
