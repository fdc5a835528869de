SELECT rtrim(employee_id) AS employee_id, CAST(date_trunc('month', day) AS DATE) AS month,
       count(*) AS shifts, 6 * count(*) AS hours, count(*) FILTER (WHERE slot = 'night') AS night_shifts
FROM (SELECT DISTINCT * FROM reception_shift) GROUP BY 1, 2
