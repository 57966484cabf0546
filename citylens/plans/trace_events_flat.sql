WITH x AS (SELECT DISTINCT ON (export_id) * FROM trace_exports),
e AS (SELECT export_id, session_id, unnest(generate_series(1, len(events))) AS p, unnest(events) AS ev FROM x),
t AS (
  SELECT *, TRY_CAST(CASE WHEN trim(ev.start) <> '' THEN ev.start END AS TIMESTAMPTZ) AS s,
            TRY_CAST(CASE WHEN trim(ev."end") <> '' THEN ev."end" END AS TIMESTAMPTZ) AS f
  FROM e)
SELECT export_id, CAST(p AS INTEGER) AS p, coalesce(session_id, '') AS session_id, coalesce(ev.id, '') AS id,
       coalesce(ev.parentId, '') AS parent_id, coalesce(ev.name, '') AS name, coalesce(ev.component, '') AS component,
       s AS start_ts, f AS end_ts,
       round(CASE WHEN s IS NULL OR f IS NULL THEN 0.0 ELSE greatest((epoch_us(f) - epoch_us(s)) / 1000.0, 0.0) END, 2)
         AS duration_ms,
       coalesce(ev.metrics.visualTitle, '') AS visual_title, coalesce(ev.metrics.visualType, '') AS visual_type,
       ev.metrics.RowCount AS row_count, coalesce(ev.metrics.QueryText, '') AS query_text
FROM t
