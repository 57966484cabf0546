WITH f AS (SELECT DISTINCT ON (circulation_id) circulation_id, CAST(congestion_index AS DOUBLE) AS c,
                  CASE WHEN isfinite(vitesse) THEN vitesse END AS v FROM fact_circulation),
b AS (SELECT quantile_cont(c, 0.01) AS c_lo, quantile_cont(c, 0.99) AS c_hi,
             quantile_cont(v, 0.01) AS v_lo, quantile_cont(v, 0.99) AS v_hi FROM f)
SELECT circulation_id, CASE WHEN c IS NOT NULL THEN least(greatest(c, c_lo), c_hi) END AS congestion_clipped,
       CASE WHEN v IS NOT NULL THEN least(greatest(v, v_lo), v_hi) END AS vitesse_clipped
FROM f CROSS JOIN b
