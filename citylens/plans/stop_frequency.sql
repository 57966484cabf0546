WITH f AS (SELECT DISTINCT ON (circulation_id) * FROM fact_circulation),
r AS (SELECT 'origin' AS role, stop_from AS stop_id FROM f WHERE stop_from IS NOT NULL
      UNION ALL SELECT 'destination', stop_to FROM f WHERE stop_to IS NOT NULL),
c AS (SELECT role, stop_id, count(*) AS n_rows FROM r GROUP BY role, stop_id),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY role ORDER BY n_rows DESC, stop_id) AS INTEGER) AS rank FROM c)
SELECT k.role, k.rank, k.stop_id,
       CASE WHEN trim(a.stop_nom) IS NULL OR trim(a.stop_nom) IN ('', 'nan', 'NaN') THEN 'N/A' ELSE trim(a.stop_nom) END
         AS stop_nom, k.n_rows
FROM k LEFT JOIN dim_arret a ON k.stop_id = a.stop_id WHERE k.rank <= 8
