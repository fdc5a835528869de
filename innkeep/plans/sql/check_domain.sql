SELECT 'reception_shift' AS table_name, 'domain' AS rule, 'slot' AS detail, CAST(seq AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM reception_shift) WHERE slot IS NOT NULL AND slot NOT IN ('morning','afternoon','evening','night')
UNION ALL
SELECT 'staff_role', 'domain', 'role', CAST(employee_id AS VARCHAR) || '|' || CAST(role AS VARCHAR) FROM staff_role WHERE role IS NOT NULL AND role NOT IN ('manager','receptionist','cleaner')
