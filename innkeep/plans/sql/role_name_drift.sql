SELECT s.employee_id, s.role, e.first_name AS register_first, e.last_name AS register_last,
       s.first_name AS role_first, s.last_name AS role_last,
       regexp_replace(trim(lower(s.first_name)), ' +', ' ', 'g') = regexp_replace(trim(lower(e.first_name)), ' +', ' ', 'g')
       AND regexp_replace(trim(lower(s.last_name)), ' +', ' ', 'g') = regexp_replace(trim(lower(e.last_name)), ' +', ' ', 'g')
         AS same_ignoring_case_and_blanks
FROM staff_role s JOIN employee e ON rtrim(e.employee_id) = rtrim(s.employee_id)
WHERE s.first_name <> e.first_name OR s.last_name <> e.last_name
