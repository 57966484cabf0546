WITH p AS (SELECT DISTINCT ON (pollution_id) * FROM fact_pollution WHERE fk_zone IS NOT NULL),
t AS (SELECT time_id, arg_min(date, periode) AS slot_date FROM dim_time GROUP BY time_id),
ranked AS (
  SELECT p.*, row_number() OVER (PARTITION BY p.fk_zone
             ORDER BY t.slot_date DESC NULLS LAST, t.time_id DESC NULLS LAST, p.pollution_id DESC) AS rn
  FROM p LEFT JOIN t ON p.fk_time = t.time_id),
agg AS (
  SELECT fk_zone, round(avg(coalesce(pm_25, 0)), 2) AS pm25_mean, round(avg(coalesce(no2, 0)), 2) AS no2_mean,
         round(avg(coalesce(aqi_index, 0)), 2) AS aqi_mean,
         count(*) FILTER (WHERE coalesce(aqi_index, 0) > 100) AS high_readings, count(*) AS n_rows
  FROM ranked WHERE rn <= 1000 GROUP BY fk_zone)
SELECT *, CASE WHEN aqi_mean <= 50 THEN 'Bon' WHEN aqi_mean <= 100 THEN 'Modéré'
               WHEN aqi_mean <= 150 THEN 'Mauvais' ELSE 'Dangereux' END AS level
FROM agg
