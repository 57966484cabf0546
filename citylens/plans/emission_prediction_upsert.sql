WITH f AS (SELECT DISTINCT ON (conso_id) * FROM fact_energieconsomation),
e AS (SELECT f.fk_zone AS zone_id, f.co2_kg,
             CASE WHEN lower(trim(d.mode)) = '' THEN NULL WHEN lower(trim(d.mode)) = 'metro' THEN 'métro'
                  WHEN lower(trim(d.mode)) = 'car' THEN 'voiture' ELSE lower(trim(d.mode)) END AS mode,
             coalesce(date_trunc('month', d.date), make_date(d.annee, d.mois, 1)) AS month
      FROM f LEFT JOIN dim_energietransport d ON f.fk_energie = d.energy_id),
m AS (SELECT zone_id, mode, month(month) AS mo, avg(co2_kg) AS co2 FROM e
      WHERE zone_id IS NOT NULL AND mode IS NOT NULL AND month IS NOT NULL GROUP BY zone_id, mode, month(month)),
z AS (SELECT zone_id, arg_max(zone_nom, zone_sk) AS zone_nom FROM dim_zone GROUP BY zone_id),
dated AS (SELECT m.*, make_date(2026 + k, mo, 1) AS pred_date FROM m CROSS JOIN generate_series(0, 3) AS g(k))
SELECT pred_date, dated.zone_id, mode AS mode_transport, CAST(year(pred_date) AS INTEGER) AS annee,
       CAST(month(pred_date) AS INTEGER) AS mois, coalesce(z.zone_nom, '') AS zone_name, co2 + 1 AS co2_kg_predite,
       TIMESTAMPTZ '2026-01-20 08:00:00+00' AS created_at
FROM dated LEFT JOIN z ON dated.zone_id = z.zone_id
WHERE pred_date BETWEEN DATE '2027-01-01' AND DATE '2029-12-31'
