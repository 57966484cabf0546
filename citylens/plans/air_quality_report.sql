WITH p AS (SELECT DISTINCT ON (pollution_id) * FROM fact_pollution),
t AS (SELECT time_id, arg_min(date, periode) AS slot_date FROM dim_time GROUP BY time_id),
latest AS (
  SELECT p.* FROM p LEFT JOIN t ON p.fk_time = t.time_id
  ORDER BY t.slot_date DESC NULLS LAST, t.time_id DESC NULLS LAST, p.pollution_id DESC LIMIT 1000)
SELECT round(avg(coalesce(pm_25, 0)), 2) AS pm25_mean, round(avg(coalesce(no2, 0)), 2) AS no2_mean,
       round(avg(coalesce(aqi_index, 0)), 2) AS aqi_mean,
       count(*) FILTER (WHERE coalesce(aqi_index, 0) > 100) AS high_readings, count(*) AS n_rows,
       CASE WHEN round(avg(coalesce(aqi_index, 0)), 2) <= 50 THEN 'Bon'
            WHEN round(avg(coalesce(aqi_index, 0)), 2) <= 100 THEN 'Modéré'
            WHEN round(avg(coalesce(aqi_index, 0)), 2) <= 150 THEN 'Mauvais' ELSE 'Dangereux' END AS level
FROM latest
