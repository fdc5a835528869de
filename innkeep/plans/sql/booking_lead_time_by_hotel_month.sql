-- with: stays
SELECT hotel_id, CAST(date_trunc('month', check_in) AS DATE) AS month, count(*) AS bookings,
       avg(lead_days) AS mean_lead_days,
       quantile_cont(lead_days, 0.5) AS median_lead_days,
       quantile_cont(lead_days, 0.9) AS p90_lead_days,
       count(*) FILTER (WHERE lead_days < 0) AS requested_after_check_in
FROM (SELECT *, CAST(check_in - CAST(requested_at AS DATE) AS INTEGER) AS lead_days FROM stays)
GROUP BY 1, 2
