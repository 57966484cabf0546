WITH x AS (SELECT DISTINCT ON (export_id) * FROM trace_exports),
e AS (SELECT export_id, unnest(events) AS ev FROM x),
c AS (
  SELECT coalesce(ev.metrics.visualType, 'unknown') AS type,
         TRY_CAST(CASE WHEN trim(ev.start) <> '' THEN ev.start END AS TIMESTAMPTZ) AS s,
         TRY_CAST(CASE WHEN trim(ev."end") <> '' THEN ev."end" END AS TIMESTAMPTZ) AS f
  FROM e WHERE ev.name = 'Visual Container Lifecycle'),
d AS (SELECT type, round(CASE WHEN s IS NULL OR f IS NULL THEN 0.0
                              ELSE greatest((epoch_us(f) - epoch_us(s)) / 1000.0, 0.0) END, 2) AS total_ms FROM c)
SELECT type, count(*) AS n_visuals, avg(total_ms) AS mean_ms, max(total_ms) AS max_ms,
       count(*) FILTER (WHERE total_ms > 750) AS n_slow
FROM d GROUP BY type
