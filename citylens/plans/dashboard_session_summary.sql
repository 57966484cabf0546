WITH RECURSIVE x AS (SELECT DISTINCT ON (export_id) * FROM trace_exports),
e AS (SELECT export_id, session_id, unnest(generate_series(1, len(events))) AS p, unnest(events) AS ev FROM x),
v AS (SELECT export_id, session_id, CAST(p AS INTEGER) AS p, ev.id AS id, ev.parentId AS parent, ev.name AS name,
             ev.metrics.visualTitle AS title, ev.metrics.visualType AS vtype, ev.metrics.RowCount AS rc,
             TRY_CAST(CASE WHEN trim(ev.start) <> '' THEN ev.start END AS TIMESTAMPTZ) AS s,
             TRY_CAST(CASE WHEN trim(ev."end") <> '' THEN ev."end" END AS TIMESTAMPTZ) AS f
      FROM e),
d AS (SELECT *, CASE WHEN s IS NULL OR f IS NULL THEN 0.0 ELSE greatest((epoch_us(f) - epoch_us(s)) / 1000.0, 0.0) END AS dur
      FROM v),
pos AS (SELECT export_id, id, min(p) AS p FROM d WHERE id IS NOT NULL GROUP BY export_id, id),
climb(export_id, p, cur, depth) AS (
  SELECT d.export_id, d.p, pos.p, 1 FROM d JOIN pos ON pos.export_id = d.export_id AND pos.id = d.parent
  UNION ALL
  SELECT c.export_id, c.p, pos.p, c.depth + 1
  FROM climb c JOIN d d2 ON d2.export_id = c.export_id AND d2.p = c.cur
       JOIN pos ON pos.export_id = c.export_id AND pos.id = d2.parent
  WHERE d2.name IS DISTINCT FROM 'Visual Container Lifecycle' AND c.depth < 600),
own AS (SELECT c.export_id, c.p, arg_min(c.cur, c.depth) AS container
        FROM climb c JOIN d d3 ON d3.export_id = c.export_id AND d3.p = c.cur
        WHERE d3.name = 'Visual Container Lifecycle' GROUP BY c.export_id, c.p),
mem AS (SELECT own.container, d.* FROM own JOIN d ON d.export_id = own.export_id AND d.p = own.p),
agg AS (SELECT export_id, container AS p,
               sum(dur) FILTER (WHERE name = 'Query') AS q, sum(dur) FILTER (WHERE name = 'Render') AS r,
               sum(dur) FILTER (WHERE name = 'Execute DAX Query') AS dx, sum(dur) FILTER (WHERE name = 'Data View Transform') AS t,
               sum(dur) FILTER (WHERE name IS NULL OR name NOT IN ('Query', 'Render', 'Execute DAX Query', 'Data View Transform',
                                                                   'Visual Container Lifecycle')) AS o,
               count(*) FILTER (WHERE name = 'Query') AS nq, sum(rc) AS rows
        FROM mem GROUP BY export_id, container),
vis AS (SELECT c.export_id, c.p, c.session_id, coalesce(c.title, 'Sans titre') AS visual, coalesce(c.vtype, 'unknown') AS type,
               round(c.dur, 2) AS total_ms, round(coalesce(a.q, 0), 2) AS query_ms, round(coalesce(a.r, 0), 2) AS render_ms,
               round(coalesce(a.dx, 0), 2) AS dax_ms, round(coalesce(a.t, 0), 2) AS transform_ms,
               round(coalesce(a.o, 0), 2) AS other_ms, coalesce(a.nq, 0) AS n_queries, CAST(coalesce(a.rows, 0) AS BIGINT) AS rows
        FROM d c LEFT JOIN agg a ON a.export_id = c.export_id AND a.p = c.p
        WHERE c.name = 'Visual Container Lifecycle'),
ev AS (SELECT export_id, count(*) AS n_events,
              greatest((epoch_us(max(f)) - epoch_us(min(s))) / 1e6, 0.0) AS span FROM d GROUP BY export_id),
vs AS (SELECT export_id, count(*) AS n_visuals, count(*) FILTER (WHERE total_ms > 750) AS n_slow,
              arg_min(visual, (-total_ms, p)) AS slowest_visual, max(total_ms) AS slowest_ms FROM vis GROUP BY export_id)
SELECT x.export_id, x.session_id, coalesce(vs.n_visuals, 0) AS n_visuals, coalesce(ev.n_events, 0) AS n_events,
       coalesce(vs.n_slow, 0) AS n_slow, coalesce(ev.span, 0.0) AS span_s, vs.slowest_visual, vs.slowest_ms
FROM x LEFT JOIN ev USING (export_id) LEFT JOIN vs USING (export_id)
