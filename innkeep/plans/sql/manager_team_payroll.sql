WITH pay AS (
  SELECT s.employee_id, s.manager_id, s.salary + coalesce(6 * sum(r.hourly_rate), 0) AS bal
  FROM staff_role s LEFT JOIN (SELECT DISTINCT * FROM reception_shift WHERE hourly_rate IS NOT NULL) r
    ON rtrim(r.employee_id) = rtrim(s.employee_id)
  WHERE s.role = 'receptionist' GROUP BY s.employee_id, s.manager_id, s.salary
  UNION ALL
  SELECT s.employee_id, s.manager_id, s.salary + coalesce(sum(c.hourly_rate), 0) AS bal
  FROM staff_role s LEFT JOIN (SELECT DISTINCT * FROM cleaning_shift WHERE hourly_rate IS NOT NULL) c
    ON rtrim(c.employee_id) = rtrim(s.employee_id)
  WHERE s.role = 'cleaner' GROUP BY s.employee_id, s.manager_id, s.salary
)
SELECT m.employee_id, m.hotel_id, count(p.employee_id) AS team,
       CAST(coalesce(sum(p.bal), 0) AS DECIMAL(18,2)) AS team_salary, m.salary AS manager_salary
FROM staff_role m LEFT JOIN pay p ON rtrim(p.manager_id) = rtrim(m.employee_id)
WHERE m.role = 'manager' GROUP BY m.employee_id, m.hotel_id, m.salary
