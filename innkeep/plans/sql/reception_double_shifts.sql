SELECT rtrim(employee_id) AS employee_id, day, count(DISTINCT slot) AS slots, count(*) AS shifts
FROM (SELECT DISTINCT * FROM reception_shift) GROUP BY 1, 2 HAVING count(DISTINCT slot) >= 2
