SELECT rtrim(employee_id) AS employee_id, day, count(*) AS rooms, count(DISTINCT hotel_id) AS hotels,
       count(*) > 6 AS over_cap
FROM (SELECT DISTINCT * FROM cleaning_shift) GROUP BY 1, 2
