WITH f AS (SELECT DISTINCT ON (circulation_id) * FROM fact_circulation
           WHERE fk_zone IS NOT NULL AND congestion_index IS NOT NULL),
t AS (SELECT time_id, make_date(first(annee), first(mois), 1) AS month FROM dim_time GROUP BY time_id)
SELECT f.fk_zone, t.month, count(*) AS n_rows, avg(f.congestion_index) AS congestion_mean,
       avg(CASE WHEN isfinite(f.vitesse) THEN f.vitesse END) AS vitesse_mean,
       avg(f.temps_trajet_min) AS temps_trajet_mean
FROM f JOIN t ON f.fk_time = CAST(t.time_id AS DOUBLE)
GROUP BY f.fk_zone, t.month
