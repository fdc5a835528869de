-- with: stays
SELECT d.offer_code, d.percent,
       (SELECT count(*) FROM guest g WHERE rtrim(g.offer_code) = rtrim(d.offer_code)) AS holders,
       (SELECT count(*) FROM applied a JOIN guest g ON rtrim(g.guest_id) = rtrim(a.guest_id)
         WHERE a.source = 'offer' AND rtrim(g.offer_code) = rtrim(d.offer_code)) AS stays,
       CAST(coalesce((SELECT sum(a.saving) FROM applied a JOIN guest g ON rtrim(g.guest_id) = rtrim(a.guest_id)
         WHERE a.source = 'offer' AND rtrim(g.offer_code) = rtrim(d.offer_code)), 0) AS DECIMAL(18,2)) AS saving
FROM discount d
