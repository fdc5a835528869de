-- with: stays
SELECT CAST(date_trunc('month', first_check_in) AS DATE) AS cohort_month, count(*) AS guests,
       count(next_check_in) AS returned,
       count(*) FILTER (WHERE next_check_in - first_check_in <= 90) AS returned_90d,
       count(*) FILTER (WHERE next_check_in - first_check_in <= 365) AS returned_365d
FROM (
  SELECT rtrim(guest_id) AS guest_id, min(check_in) AS first_check_in
  FROM stays WHERE guest_id IS NOT NULL GROUP BY 1
) f LEFT JOIN LATERAL (
  SELECT min(s.check_in) AS next_check_in FROM stays s
  WHERE s.guest_id IS NOT NULL AND rtrim(s.guest_id) = f.guest_id AND s.check_in > f.first_check_in
) n ON true
GROUP BY 1
