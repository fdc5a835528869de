SELECT DISTINCT seq, hotel_id, day, slot FROM reception_shift
WHERE rtrim(employee_id) = 'GSGVWY74C52T832K' AND day BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
