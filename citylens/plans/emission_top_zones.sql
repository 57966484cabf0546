WITH f AS (SELECT DISTINCT ON (conso_id) * FROM fact_energieconsomation),
s AS (SELECT fk_zone AS zone_id, sum(co2_kg) AS co2_sum FROM f WHERE fk_zone IS NOT NULL GROUP BY fk_zone),
top AS (SELECT *, CAST(row_number() OVER (ORDER BY co2_sum DESC NULLS LAST, zone_id) AS INTEGER) AS rank FROM s),
z AS (SELECT zone_id, arg_max(zone_nom, zone_sk) AS zone_nom, arg_max(ville, zone_sk) AS ville FROM dim_zone GROUP BY zone_id)
SELECT t.rank, t.zone_id,
       CASE WHEN trim(z.zone_nom) IS NULL THEN 'Zone ' || CAST(t.zone_id AS VARCHAR)
            WHEN z.ville IS NULL THEN trim(z.zone_nom) ELSE trim(z.zone_nom) || ' — ' || z.ville END AS zone_label,
       t.co2_sum, 100 * t.co2_sum / (SELECT sum(co2_sum) FROM top WHERE rank <= 10) AS share_top10_pct,
       100 * t.co2_sum / (SELECT sum(co2_sum) FROM s) AS share_total_pct
FROM top t LEFT JOIN z ON t.zone_id = z.zone_id WHERE t.rank <= 10
