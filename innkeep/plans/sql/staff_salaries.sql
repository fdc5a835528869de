SELECT DISTINCT first_name, last_name, salary FROM staff_role
WHERE role IN ('receptionist', 'cleaner') ORDER BY last_name
