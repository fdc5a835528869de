SELECT employee_id, role, first_name, last_name,
       CASE WHEN role IN ('receptionist', 'cleaner') THEN CAST(0 AS DECIMAL(8,2)) ELSE salary END AS salary,
       manager_id, hotel_id FROM staff_role
