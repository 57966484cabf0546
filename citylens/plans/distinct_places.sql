SELECT DISTINCT 'city' AS kind, CAST(NULL AS BIGINT) AS zone_id, CAST(NULL AS VARCHAR) AS zone_nom, ville
FROM dim_zone WHERE ville IS NOT NULL
UNION ALL
SELECT DISTINCT 'zone' AS kind, zone_id, trim(zone_nom) AS zone_nom, ville FROM dim_zone WHERE zone_id IS NOT NULL
