WITH f AS (SELECT DISTINCT ON (conso_id) * FROM fact_energieconsomation),
e AS (SELECT f.co2_kg AS x,
             CASE WHEN lower(trim(d.mode)) = '' THEN NULL WHEN lower(trim(d.mode)) = 'metro' THEN 'métro'
                  WHEN lower(trim(d.mode)) = 'car' THEN 'voiture' ELSE lower(trim(d.mode)) END AS mode
      FROM f LEFT JOIN dim_energietransport d ON f.fk_energie = d.energy_id),
r AS (SELECT * FROM e WHERE mode IS NOT NULL AND x IS NOT NULL),
q AS (SELECT mode, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3, avg(x) AS mean FROM r GROUP BY mode)
SELECT q.mode, q.n, q.q1, q.median, q.q3, q.mean,
       min(r.x) FILTER (WHERE r.x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(r.x) FILTER (WHERE r.x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       count(*) FILTER (WHERE r.x < q.q1 - 1.5 * (q.q3 - q.q1) OR r.x > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN r ON q.mode = r.mode
GROUP BY q.mode, q.n, q.q1, q.median, q.q3, q.mean
