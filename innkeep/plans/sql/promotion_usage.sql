-- with: stays
SELECT p.promo_date,
       count(a.seq) AS claims,
       count(a.seq) FILTER (WHERE a.source = 'promotion') AS applied,
       count(a.seq) FILTER (WHERE NOT a.promo_in_stay) AS outside_stay,
       CAST(coalesce(sum(a.saving) FILTER (WHERE a.source = 'promotion'), 0) AS DECIMAL(18,2)) AS saving
FROM promotion p LEFT JOIN applied a ON a.promo_date = p.promo_date
GROUP BY p.promo_date
