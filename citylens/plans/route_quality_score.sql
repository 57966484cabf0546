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
           FROM rw CROSS JOIN rg)
SELECT circulation_id, quality_score FROM scored
