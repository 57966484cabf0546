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
