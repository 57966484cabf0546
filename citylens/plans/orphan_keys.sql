WITH rel(relation, fk_value) AS (
  SELECT 'fact_circulation.fk_zone->dim_zone.zone_id', CAST(fk_zone AS DOUBLE) FROM fact_circulation
  UNION ALL SELECT 'fact_safetyroad.fk_zone->dim_zone.zone_id', fk_zone FROM fact_safetyroad
  UNION ALL SELECT 'fact_energieconsomation.fk_zone->dim_zone.zone_id', fk_zone FROM fact_energieconsomation
  UNION ALL SELECT 'fact_pollution.fk_zone->dim_zone.zone_id', fk_zone FROM fact_pollution
  UNION ALL SELECT 'fact_circulation.fk_time->dim_time.time_id', fk_time FROM fact_circulation
  UNION ALL SELECT 'fact_pollution.fk_time->dim_time.time_id', fk_time FROM fact_pollution
  UNION ALL SELECT 'fact_circulation.stop_from->dim_arret.stop_id', stop_from FROM fact_circulation
  UNION ALL SELECT 'fact_circulation.stop_to->dim_arret.stop_id', stop_to FROM fact_circulation
  UNION ALL SELECT 'fact_energieconsomation.fk_arret->dim_arret.stop_id', fk_arret FROM fact_energieconsomation
  UNION ALL SELECT 'fact_safetyroad.fk_accident->dim_accidents.accident_id', fk_accident FROM fact_safetyroad
  UNION ALL SELECT 'fact_energieconsomation.fk_energie->dim_energietransport.energy_id', fk_energie FROM fact_energieconsomation),
dims(dim, k) AS (
  SELECT 'dim_zone', CAST(zone_id AS DOUBLE) FROM dim_zone UNION ALL SELECT 'dim_time', time_id FROM dim_time
  UNION ALL SELECT 'dim_arret', stop_id FROM dim_arret UNION ALL SELECT 'dim_accidents', accident_id FROM dim_accidents
  UNION ALL SELECT 'dim_energietransport', energy_id FROM dim_energietransport)
SELECT relation, CAST(fk_value AS BIGINT) AS fk_value, count(*) AS n_rows
FROM rel
WHERE fk_value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dims WHERE dims.dim = split_part(split_part(rel.relation, '->', 2), '.', 1)
                                      AND dims.k = rel.fk_value)
GROUP BY relation, fk_value
