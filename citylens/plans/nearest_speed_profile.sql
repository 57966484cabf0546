WITH l AS (SELECT DISTINCT ON (request_id) * FROM api_log WHERE objective = '2'),
j AS (SELECT request_id, CASE WHEN json_valid(input_json) AND json_type(input_json) = 'OBJECT' THEN CAST(input_json AS JSON) END AS v
      FROM l),
q AS (SELECT request_id, lower(trim(json_extract_string(v, '$.ville'))) AS city,
             CAST(json_extract(v, '$.vitesse') AS DOUBLE) AS v0
      FROM j WHERE json_type(v, '$.ville') = 'VARCHAR' AND json_type(v, '$.vitesse') IN ('BIGINT', 'UBIGINT', 'DOUBLE')),
z AS (SELECT zone_id, lower(trim(arg_max(ville, zone_sk))) AS city FROM dim_zone GROUP BY zone_id),
f AS (SELECT DISTINCT ON (circulation_id) * FROM fact_circulation),
c AS (SELECT f.circulation_id, z.city, f.vitesse, f.temps_trajet_min AS t, CAST(f.congestion_index AS DOUBLE) AS cg
      FROM f JOIN z ON f.fk_zone = z.zone_id
      WHERE isfinite(f.vitesse) AND f.temps_trajet_min IS NOT NULL AND f.congestion_index IS NOT NULL AND z.city IS NOT NULL),
cs AS (SELECT city, avg(vitesse) AS speed, min(cg) AS cmin, max(cg) AS cmax FROM c GROUP BY city),
k AS (SELECT q.request_id, c.t, c.cg,
             row_number() OVER (PARTITION BY q.request_id ORDER BY abs(c.vitesse - q.v0), c.circulation_id) AS rn
      FROM q JOIN c ON q.city = c.city),
a AS (SELECT request_id, count(*) AS n_rows, avg(t) AS temps_mean, avg(cg) AS congestion_mean FROM k WHERE rn <= 200 GROUP BY request_id)
SELECT a.request_id, a.n_rows, a.temps_mean, a.congestion_mean,
       CASE WHEN cs.cmin BETWEEN 0 AND 1 AND cs.cmax BETWEEN 0 AND 1 THEN a.congestion_mean
            WHEN cs.cmax > cs.cmin THEN (a.congestion_mean - cs.cmin) / (cs.cmax - cs.cmin) ELSE 0.0 END AS congestion_scaled,
       cs.speed AS city_speed_mean, cs.cmin AS congestion_min, cs.cmax AS congestion_max
FROM a JOIN q USING (request_id) JOIN cs ON q.city = cs.city
