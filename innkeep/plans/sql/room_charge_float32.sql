-- with: stays
SELECT seq, booking_code, nights, applied_percent,
       CASE WHEN applied_percent = 0 THEN CAST(CAST(nightly_rate AS DECIMAL(18,2)) * nights AS DECIMAL(18,2))
            ELSE CAST(round(CAST(printf('%.15g',
                   CAST(CAST(nightly_rate AS DECIMAL(18,2)) * nights AS DOUBLE)
                   * CAST(CAST(1 AS FLOAT) - CAST(applied_percent AS FLOAT) / CAST(100 AS FLOAT) AS DOUBLE)
                 ) AS DECIMAL(38,15)), 2) AS DECIMAL(18,2)) END AS room_charge
FROM booking_total
