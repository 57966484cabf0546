WITH f AS (SELECT DISTINCT ON (conso_id) * FROM fact_energieconsomation),
e AS (SELECT f.fk_zone AS zone_id, f.activity_value, f.emission_factor, f.dechets_kg, f.station_kwh,
             CASE WHEN lower(trim(d.mode)) = '' THEN NULL WHEN lower(trim(d.mode)) = 'metro' THEN 'métro'
                  WHEN lower(trim(d.mode)) = 'car' THEN 'voiture' ELSE lower(trim(d.mode)) END AS mode,
             coalesce(date_trunc('month', d.date), make_date(d.annee, d.mois, 1)) AS month
      FROM f LEFT JOIN dim_energietransport d ON f.fk_energie = d.energy_id),
g AS (
  SELECT grouping(zone_id) AS gz, grouping(mode) AS gmo, grouping(m) AS gm, zone_id, mode, m,
         count(*) AS n_rows, avg(activity_value) AS activity_value, avg(emission_factor) AS emission_factor,
         avg(dechets_kg) AS dechets_kg, avg(station_kwh) AS station_kwh, max(year(month)) AS latest_year
  FROM (SELECT *, month(month) AS m FROM e) GROUP BY CUBE (zone_id, mode, m))
SELECT concat_ws('+', CASE WHEN gz = 0 THEN 'zone_id' END, CASE WHEN gmo = 0 THEN 'mode' END,
                 CASE WHEN gm = 0 THEN 'm' END) AS level,
       zone_id, mode, CAST(m AS INTEGER) AS m, n_rows, activity_value, emission_factor, dechets_kg, station_kwh,
       CAST(latest_year AS INTEGER) AS latest_year
FROM g
