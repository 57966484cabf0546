WITH f AS (SELECT DISTINCT ON (circulation_id) * FROM fact_circulation
           WHERE fk_zone IS NOT NULL AND congestion_index IS NOT NULL),
t AS (SELECT time_id, make_date(first(annee), first(mois), 1) AS month FROM dim_time GROUP BY time_id),
r AS (SELECT f.fk_zone, t.month, CAST(f.congestion_index AS DOUBLE) AS c
      FROM f JOIN t ON f.fk_time = CAST(t.time_id AS DOUBLE)),
b AS (SELECT quantile_cont(c, 0.01) AS lo, quantile_cont(c, 0.99) AS hi FROM r),
s AS (SELECT fk_zone, month, avg(least(greatest(c, lo), hi)) AS y FROM r CROSS JOIN b GROUP BY fk_zone, month),
p AS (SELECT *, row_number() OVER (PARTITION BY fk_zone ORDER BY month) AS pos,
             count(*) OVER (PARTITION BY fk_zone) AS n FROM s),
rec AS (SELECT fk_zone, month, y, row_number() OVER (PARTITION BY fk_zone ORDER BY month DESC) AS rk FROM s),
q AS (SELECT fk_zone, month, y, row_number() OVER (PARTITION BY fk_zone ORDER BY month) AS pos,
             count(*) OVER (PARTITION BY fk_zone) AS n FROM rec WHERE rk <= 12),
sp AS (SELECT *, n - CASE WHEN n <= 9 THEN greatest(1, n // 5) ELSE 6 END AS n_train,
              CASE WHEN n <= 9 THEN greatest(1, n // 5) ELSE 6 END AS n_test FROM q WHERE n >= 2),
par AS (SELECT fk_zone, max(pos) AS t, arg_max(y, pos) AS y_last, arg_min(y, pos) AS y_first,
               avg(y) FILTER (WHERE pos > n_train - 3) AS mean3
        FROM sp WHERE pos <= n_train GROUP BY fk_zone),
te AS (SELECT fk_zone, y, pos - n_train AS h, n_train, n_test FROM sp WHERE pos > n_train),
fc AS (SELECT te.*, m.model,
              CASE m.model WHEN 'last' THEN par.y_last WHEN 'mean' THEN par.mean3
                   ELSE par.y_last + te.h * CASE WHEN par.t >= 2 THEN (par.y_last - par.y_first) / (par.t - 1) ELSE 0 END
              END AS fcst
       FROM te JOIN par USING (fk_zone) CROSS JOIN (VALUES ('last'), ('mean'), ('drift')) m(model)),
err AS (SELECT fk_zone, model, sqrt(avg((y - fcst) ^ 2)) AS rmse FROM fc GROUP BY fk_zone, model),
best AS (SELECT fk_zone, min(rmse) AS b FROM err GROUP BY fk_zone),
pick AS (SELECT e.fk_zone, arg_min(e.model, CASE e.model WHEN 'drift' THEN 1 WHEN 'mean' THEN 2 ELSE 3 END) AS model
         FROM err e JOIN best USING (fk_zone) WHERE e.rmse <= best.b + 1e-9 GROUP BY e.fk_zone),
sizes AS (SELECT fk_zone, max(n) AS n FROM sp GROUP BY fk_zone),
chosen AS (SELECT s.fk_zone, CASE WHEN s.n < 12 THEN 'drift' ELSE p.model END AS model FROM sizes s LEFT JOIN pick p USING (fk_zone)),
full_par AS (SELECT fk_zone, max(pos) AS t, arg_max(y, pos) AS y_last, arg_min(y, pos) AS y_first,
                    avg(y) FILTER (WHERE pos > n - 3) AS mean3, max(month) AS last_month FROM sp GROUP BY fk_zone)
SELECT c.fk_zone, c.model, CAST(st AS INTEGER) AS step, CAST(fp.last_month + to_months(CAST(st AS INTEGER)) AS DATE) AS month,
       CASE c.model WHEN 'last' THEN fp.y_last WHEN 'mean' THEN fp.mean3
            ELSE fp.y_last + st * CASE WHEN fp.t >= 2 THEN (fp.y_last - fp.y_first) / (fp.t - 1) ELSE 0 END END AS yhat
FROM chosen c JOIN full_par fp USING (fk_zone) CROSS JOIN generate_series(1, 36) AS gs(st)
