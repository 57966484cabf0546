WITH f AS (SELECT DISTINCT ON (conso_id) * FROM fact_energieconsomation),
e AS (SELECT f.fk_zone AS zone_id, f.activity_value, f.emission_factor, f.dechets_kg, f.station_kwh,
             CASE WHEN lower(trim(d.mode)) = '' THEN NULL WHEN lower(trim(d.mode)) = 'metro' THEN 'métro'
                  WHEN lower(trim(d.mode)) = 'car' THEN 'voiture' ELSE lower(trim(d.mode)) END AS mode
      FROM f LEFT JOIN dim_energietransport d ON f.fk_energie = d.energy_id),
g AS (SELECT median(activity_value) AS a, median(emission_factor) AS b, median(dechets_kg) AS c,
             median(station_kwh) AS d FROM e),
p AS (SELECT zone_id, mode, count(*) AS n, median(activity_value) AS a, median(emission_factor) AS b,
             median(dechets_kg) AS c, median(station_kwh) AS d
      FROM e WHERE zone_id IS NOT NULL AND mode IS NOT NULL GROUP BY zone_id, mode),
grid AS (SELECT z.zone_id, m.mode FROM (SELECT DISTINCT zone_id FROM e WHERE zone_id IS NOT NULL) z
         CROSS JOIN (SELECT DISTINCT mode FROM e WHERE mode IS NOT NULL) m)
SELECT grid.zone_id, grid.mode, coalesce(p.n, 0) AS n_rows, coalesce(p.a, g.a) AS activity_value,
       coalesce(p.b, g.b) AS emission_factor, coalesce(p.c, g.c) AS dechets_kg, coalesce(p.d, g.d) AS station_kwh
FROM grid CROSS JOIN g LEFT JOIN p ON p.zone_id = grid.zone_id AND p.mode = grid.mode
