WITH v(table_name, column_name, x) AS (
  SELECT 'fact_circulation', 'vitesse', vitesse FROM fact_circulation
  UNION ALL SELECT 'fact_circulation', 'temps_trajet_min', temps_trajet_min FROM fact_circulation
  UNION ALL SELECT 'fact_circulation', 'congestion_index', congestion_index FROM fact_circulation
  UNION ALL SELECT 'fact_safetyroad', 'volume', volume FROM fact_safetyroad
  UNION ALL SELECT 'fact_energieconsomation', 'activity_value', activity_value FROM fact_energieconsomation
  UNION ALL SELECT 'fact_energieconsomation', 'emission_factor', emission_factor FROM fact_energieconsomation
  UNION ALL SELECT 'fact_energieconsomation', 'co2_kg', co2_kg FROM fact_energieconsomation
  UNION ALL SELECT 'fact_energieconsomation', 'dechets_kg', dechets_kg FROM fact_energieconsomation
  UNION ALL SELECT 'fact_energieconsomation', 'station_kwh', station_kwh FROM fact_energieconsomation
  UNION ALL SELECT 'fact_energieconsomation', 'energie_kwh', energie_kwh FROM fact_energieconsomation
  UNION ALL SELECT 'fact_pollution', 'pm_25', pm_25 FROM fact_pollution
  UNION ALL SELECT 'fact_pollution', 'no2', no2 FROM fact_pollution
  UNION ALL SELECT 'fact_pollution', 'aqi_index', aqi_index FROM fact_pollution),
f AS (SELECT table_name, column_name, CASE WHEN isfinite(CAST(x AS DOUBLE)) THEN CAST(x AS DOUBLE) END AS x FROM v)
SELECT table_name, column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS sd, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM f GROUP BY table_name, column_name
