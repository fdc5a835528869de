SELECT 'employee' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM employee
UNION ALL
SELECT 'staff_role' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM staff_role
UNION ALL
SELECT 'discount' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM discount
UNION ALL
SELECT 'guest' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM guest
UNION ALL
SELECT 'room' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM room
UNION ALL
SELECT 'promotion' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM promotion
UNION ALL
SELECT 'booking', count(*), count(DISTINCT seq) FROM booking
UNION ALL
SELECT 'parking', count(*), count(DISTINCT seq) FROM parking
UNION ALL
SELECT 'dining', count(*), count(DISTINCT seq) FROM dining
UNION ALL
SELECT 'reception_shift', count(*), count(DISTINCT seq) FROM reception_shift
UNION ALL
SELECT 'cleaning_shift', count(*), count(DISTINCT seq) FROM cleaning_shift
