WITH f AS (SELECT DISTINCT ON (circulation_id) circulation_id, fk_time, fk_zone, segment_id, line_id, stop_from, stop_to,
                  CASE WHEN isfinite(vitesse) THEN vitesse END AS v, temps_trajet_min AS t,
                  CAST(congestion_index AS DOUBLE) AS c
           FROM fact_circulation),
r AS (SELECT * FROM f WHERE v IS NOT NULL OR t IS NOT NULL OR c IS NOT NULL),
q AS (SELECT quantile_cont(v, 0.01) AS vlo, quantile_cont(v, 0.99) AS vhi, quantile_cont(t, 0.01) AS tlo,
             quantile_cont(t, 0.99) AS thi, quantile_cont(c, 0.01) AS clo, quantile_cont(c, 0.99) AS chi FROM r),
cl AS (SELECT r.*,
              CASE WHEN vhi > vlo THEN CASE WHEN v IS NOT NULL THEN least(greatest(v, vlo), vhi) END ELSE v END AS vc,
              CASE WHEN thi > tlo THEN CASE WHEN t IS NOT NULL THEN least(greatest(t, tlo), thi) END ELSE t END AS tc,
              CASE WHEN chi > clo THEN CASE WHEN c IS NOT NULL THEN least(greatest(c, clo), chi) END ELSE c END AS cc
       FROM r CROSS JOIN q),
mu AS (SELECT avg(vc) AS vm, avg(tc) AS tm, avg(cc) AS cm FROM cl),
fi AS (SELECT cl.*, coalesce(vc, vm) AS vf, coalesce(tc, tm) AS tf, coalesce(cc, cm) AS cf FROM cl CROSS JOIN mu),
sd AS (SELECT stddev_pop(vf) AS vs, stddev_pop(tf) AS ts, stddev_pop(cf) AS cs, avg(vf) AS vmu, avg(tf) AS tmu,
              avg(cf) AS cmu FROM fi),
rw AS (SELECT fi.*, 0.5 * coalesce(CASE WHEN vs = 0 THEN 0.0 ELSE (vf - vmu) / vs END, 0.0)
                    - 0.3 * coalesce(CASE WHEN ts = 0 THEN 0.0 ELSE (tf - tmu) / ts END, 0.0)
                    - 0.2 * coalesce(CASE WHEN cs = 0 THEN 0.0 ELSE (cf - cmu) / cs END, 0.0) AS raw
       FROM fi CROSS JOIN sd),
rg AS (SELECT min(raw) AS lo, max(raw) AS hi FROM rw),
scored AS (SELECT rw.*, CASE WHEN hi > lo THEN 2 * (raw - lo) / (hi - lo) - 1 ELSE raw END AS quality_score
           FROM rw CROSS JOIN rg),
prof AS (SELECT segment_id, avg(vf) AS a, avg(tf) AS b, avg(cf) AS c, avg(quality_score) AS q
         FROM scored WHERE segment_id IS NOT NULL GROUP BY segment_id),
st AS (SELECT avg(a) AS ma, stddev_pop(a) AS sa, avg(b) AS mb, stddev_pop(b) AS sb, avg(c) AS mc, stddev_pop(c) AS sc,
              avg(q) AS mq, stddev_pop(q) AS sq FROM prof),
zz AS (SELECT segment_id, CASE WHEN sa = 0 THEN 0.0 ELSE (a - ma) / sa END AS a, CASE WHEN sb = 0 THEN 0.0 ELSE (b - mb) / sb END AS b,
              CASE WHEN sc = 0 THEN 0.0 ELSE (c - mc) / sc END AS c, CASE WHEN sq = 0 THEN 0.0 ELSE (q - mq) / sq END AS q
       FROM prof CROSS JOIN st),
zc AS (SELECT segment_id, fk_zone, count(*) AS n FROM scored WHERE segment_id IS NOT NULL AND fk_zone IS NOT NULL
       GROUP BY segment_id, fk_zone),
mz AS (SELECT segment_id, arg_min(fk_zone, (-n, fk_zone)) AS cl FROM zc GROUP BY segment_id),
pts AS (SELECT zz.*, mz.cl FROM zz JOIN mz USING (segment_id)),
pair AS (SELECT p.segment_id, p.cl, o.cl AS ocl, sum(sqrt((p.a - o.a) ^ 2 + (p.b - o.b) ^ 2 + (p.c - o.c) ^ 2 + (p.q - o.q) ^ 2)) AS ds,
                count(*) AS n
         FROM pts p CROSS JOIN pts o GROUP BY p.segment_id, p.cl, o.cl),
ab AS (SELECT segment_id,
              max(CASE WHEN cl = ocl AND n > 1 THEN ds / (n - 1) END) AS a, max(CASE WHEN cl = ocl THEN n END) AS own_n,
              min(CASE WHEN cl <> ocl THEN ds / n END) AS b FROM pair GROUP BY segment_id),
sil AS (SELECT avg(CASE WHEN own_n = 1 OR b IS NULL THEN 0.0 WHEN greatest(a, b) > 0 THEN (b - a) / greatest(a, b) ELSE 0.0 END)
               AS silhouette FROM ab),
cen AS (SELECT cl, avg(a) AS a, avg(b) AS b, avg(c) AS c, avg(q) AS q FROM pts GROUP BY cl),
spr AS (SELECT p.cl, avg(sqrt((p.a - m.a) ^ 2 + (p.b - m.b) ^ 2 + (p.c - m.c) ^ 2 + (p.q - m.q) ^ 2)) AS s
        FROM pts p JOIN cen m USING (cl) GROUP BY p.cl),
cs AS (SELECT cen.*, spr.s FROM cen JOIN spr USING (cl)),
dbi AS (SELECT avg(r) AS davies_bouldin FROM (
          SELECT x.cl, max((x.s + y.s) / sqrt((x.a - y.a) ^ 2 + (x.b - y.b) ^ 2 + (x.c - y.c) ^ 2 + (x.q - y.q) ^ 2)) AS r
          FROM cs x JOIN cs y ON x.cl <> y.cl GROUP BY x.cl))
SELECT (SELECT count(*) FROM pts) AS n_segments, (SELECT count(DISTINCT cl) FROM pts) AS n_clusters, sil.silhouette,
       dbi.davies_bouldin
FROM sil CROSS JOIN dbi
