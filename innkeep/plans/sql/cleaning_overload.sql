SELECT rtrim(employee_id) AS employee_id, day, count(*) AS rooms
FROM (SELECT DISTINCT * FROM cleaning_shift) GROUP BY 1, 2 HAVING count(*) > 6
