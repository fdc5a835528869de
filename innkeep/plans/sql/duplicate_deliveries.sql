SELECT 'booking' AS table_name, seq, count(*) AS copies FROM booking GROUP BY seq HAVING count(*) > 1
UNION ALL SELECT 'parking', seq, count(*) FROM parking GROUP BY seq HAVING count(*) > 1
UNION ALL SELECT 'dining', seq, count(*) FROM dining GROUP BY seq HAVING count(*) > 1
UNION ALL SELECT 'reception_shift', seq, count(*) FROM reception_shift GROUP BY seq HAVING count(*) > 1
UNION ALL SELECT 'cleaning_shift', seq, count(*) FROM cleaning_shift GROUP BY seq HAVING count(*) > 1
