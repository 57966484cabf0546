WITH ih AS (
WITH l AS (SELECT DISTINCT ON (request_id) * FROM api_log WHERE objective IS NOT NULL),
j AS (SELECT request_id, objective, ts,
             CASE WHEN json_valid(input_json) AND json_type(input_json) = 'OBJECT' THEN CAST(input_json AS JSON) END AS v
      FROM l),
f(objective, key) AS (VALUES ('2', 'vitesse'), ('2', 'temps_trajet_min'), ('2', 'congestion_index'),
  ('3', 'volume'), ('3', 'taux_1000'), ('3', 'year'), ('3', 'month'), ('3', 'zone_id'), ('3', 'type'), ('3', 'categorie'),
  ('3', 'zone_nom'), ('4', 'activity_value'), ('4', 'emission_factor'), ('4', 'dechets_kg'), ('4', 'station_kwh'),
  ('4', 'year'), ('4', 'month'), ('4', 'mode'), ('4', 'activity_type')),
rg(objective, key, lo, hi) AS (VALUES ('1', 'steps', 1, 36), ('2', 'vitesse', 1, 140), ('2', 'temps_trajet_min', 1, 300),
  ('2', 'congestion_index', 0, 9), ('3', 'volume', 0, 100000), ('3', 'taux_1000', 0, 1000), ('3', 'year', 2020, 2035),
  ('3', 'month', 1, 12), ('3', 'zone_id', 0, 100000), ('4', 'activity_value', 0, 100000), ('4', 'emission_factor', 0, 20),
  ('4', 'dechets_kg', 0, 50000), ('4', 'station_kwh', 0, 100000), ('4', 'year', 2020, 2035), ('4', 'month', 1, 12)),
m AS (SELECT j.request_id, avg(CASE WHEN j.v IS NULL OR json_type(j.v, '$."' || f.key || '"') IS NULL
                                     OR json_type(j.v, '$."' || f.key || '"') = 'NULL'
                                     OR (json_type(j.v, '$."' || f.key || '"') = 'VARCHAR'
                                         AND json_extract_string(j.v, '$."' || f.key || '"') = '') THEN 1.0 ELSE 0.0 END) AS mr
      FROM j JOIN f ON j.objective = f.objective GROUP BY j.request_id),
d AS (SELECT j.request_id,
             count(*) FILTER (WHERE num IS NOT NULL) AS present,
             count(*) FILTER (WHERE num IS NOT NULL AND (num < rg.lo OR num > rg.hi)) AS outside
      FROM j JOIN rg ON j.objective = rg.objective,
           LATERAL (SELECT CASE WHEN json_type(j.v, '$."' || rg.key || '"') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                                THEN CAST(json_extract(j.v, '$."' || rg.key || '"') AS DOUBLE) END AS num) x
      GROUP BY j.request_id),
fr AS (SELECT request_id, ts,
              CASE WHEN json_type(v, '$.timestamp') IS NOT NULL AND json_type(v, '$.timestamp') <> 'NULL'
                     THEN TRY_CAST(json_extract_string(v, '$.timestamp') AS TIMESTAMPTZ)
                   WHEN json_type(v, '$.event_time') IS NOT NULL AND json_type(v, '$.event_time') <> 'NULL'
                     THEN TRY_CAST(json_extract_string(v, '$.event_time') AS TIMESTAMPTZ)
                   WHEN json_type(v, '$.date') IS NOT NULL AND json_type(v, '$.date') <> 'NULL'
                     THEN TRY_CAST(json_extract_string(v, '$.date') AS TIMESTAMPTZ)
                   WHEN json_type(v, '$.year') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(v, '$.month') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                     THEN TRY(make_timestamptz(CAST(json_extract(v, '$.year') AS BIGINT), CAST(json_extract(v, '$.month') AS BIGINT), 1, 0, 0, 0, 'UTC'))
              END AS stamp
       FROM j)
SELECT j.request_id, j.objective, coalesce(m.mr, 0.0) AS missing_ratio,
       CASE WHEN coalesce(d.present, 0) > 0 THEN d.outside / d.present ELSE 0.0 END AS drift_score,
       coalesce(greatest((epoch_us(fr.ts) - epoch_us(fr.stamp)) / 1e6, 0.0), 0.0) AS freshness_s
FROM j LEFT JOIN m USING (request_id) LEFT JOIN d USING (request_id) LEFT JOIN fr USING (request_id)
),
cf AS (
WITH l AS (SELECT DISTINCT ON (request_id) * FROM api_log WHERE objective IS NOT NULL),
j AS (SELECT request_id, objective,
             CASE WHEN json_valid(output_json) AND json_type(output_json) = 'OBJECT' THEN CAST(output_json AS JSON) END AS o
      FROM l),
n AS (SELECT request_id, objective,
             CASE WHEN json_type(o, '$.probability') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  THEN CAST(json_extract(o, '$.probability') AS DOUBLE) END AS p,
             CASE WHEN json_type(o, '$.prediction') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  THEN CAST(json_extract(o, '$.prediction') AS DOUBLE) END AS pred,
             CASE WHEN json_type(o, '$.forecast') = 'ARRAY' THEN TRY_CAST(json_extract(o, '$.forecast') AS DOUBLE[]) END AS fc,
             CASE WHEN json_type(o, '$.co2_kg') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(o, '$.energie_kwh') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  THEN [abs(CAST(json_extract(o, '$.co2_kg') AS DOUBLE)), abs(CAST(json_extract(o, '$.energie_kwh') AS DOUBLE))] END AS em
      FROM j),
c AS (SELECT *, CASE objective WHEN '1' THEN fc WHEN '4' THEN em END AS arr FROM n),
cv AS (SELECT *, CASE WHEN arr IS NOT NULL AND len(arr) > 0 AND list_count(arr) = len(arr)
                      THEN 1.0 / (1.0 + sqrt(list_aggregate(arr, 'var_pop')) / (abs(list_avg(arr)) + 1e-9)) END AS inv
       FROM c)
SELECT request_id, objective,
       coalesce(CASE objective WHEN '3' THEN greatest(p, 1 - p) WHEN '2' THEN 1.0 / (1.0 + exp(-abs(pred)))
                               ELSE inv END,
                CASE objective WHEN '1' THEN 0.86 WHEN '2' THEN 0.90 WHEN '3' THEN 0.72 WHEN '4' THEN 0.84 END) AS confidence
FROM cv
),
lg AS (SELECT DISTINCT ON (request_id) request_id, ts, duration_ms FROM api_log),
h AS (SELECT ih.request_id, ih.objective, lg.ts, lg.duration_ms, ih.missing_ratio, ih.drift_score, cf.confidence,
             CAST(CASE ih.objective WHEN '1' THEN 0.86 WHEN '2' THEN 0.90 WHEN '3' THEN 0.72 WHEN '4' THEN 0.84 END AS DOUBLE) AS bc,
             CAST(CASE ih.objective WHEN '1' THEN 0.25 WHEN '2' THEN 0.30 WHEN '3' THEN 0.30 WHEN '4' THEN 0.35 END AS DOUBLE) AS bl
      FROM ih JOIN cf USING (request_id) JOIN lg USING (request_id))
SELECT request_id, objective, ts, 'latency' AS alert, duration_ms / 1000.0 AS value FROM h WHERE duration_ms / 1000.0 > 3 * bl
UNION ALL SELECT request_id, objective, ts, 'confidence_decrease', confidence FROM h WHERE confidence < bc - 0.10
UNION ALL SELECT request_id, objective, ts, 'drift_detected', drift_score FROM h WHERE drift_score > 0.30
UNION ALL SELECT request_id, objective, ts, 'missing_values', missing_ratio FROM h WHERE missing_ratio > 0.20
