WITH f AS (SELECT DISTINCT ON (conso_id) * FROM fact_energieconsomation),
z AS (SELECT zone_id, arg_max(zone_nom, zone_sk) AS zone_nom FROM dim_zone GROUP BY zone_id)
SELECT f.conso_id, f.fk_zone AS zone_id, z.zone_nom,
       CASE WHEN lower(trim(d.mode)) = '' THEN NULL WHEN lower(trim(d.mode)) = 'metro' THEN 'métro'
            WHEN lower(trim(d.mode)) = 'car' THEN 'voiture' ELSE lower(trim(d.mode)) END AS mode,
       CAST(coalesce(date_trunc('month', d.date), make_date(d.annee, d.mois, 1)) AS DATE) AS month,
       f.activity_value, f.emission_factor, f.co2_kg, f.dechets_kg, f.station_kwh, f.energie_kwh
FROM f LEFT JOIN dim_energietransport d ON f.fk_energie = d.energy_id LEFT JOIN z ON f.fk_zone = z.zone_id
