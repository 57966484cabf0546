WITH f AS (SELECT DISTINCT ON (circulation_id) * FROM fact_circulation),
l AS (
  SELECT f.circulation_id, f.segment_id, f.line_id, f.stop_from, f.stop_to,
         CASE WHEN trim(o.stop_nom) IS NULL OR trim(o.stop_nom) IN ('', 'nan', 'NaN') THEN 'N/A' ELSE trim(o.stop_nom) END AS stop_depart,
         CASE WHEN trim(o.ville) IS NULL OR trim(o.ville) IN ('', 'nan', 'NaN') THEN 'N/A' ELSE trim(o.ville) END AS ville_depart,
         CASE WHEN trim(d.stop_nom) IS NULL OR trim(d.stop_nom) IN ('', 'nan', 'NaN') THEN 'N/A' ELSE trim(d.stop_nom) END AS stop_arrivee,
         CASE WHEN trim(d.ville) IS NULL OR trim(d.ville) IN ('', 'nan', 'NaN') THEN 'N/A' ELSE trim(d.ville) END AS ville_arrivee
  FROM f LEFT JOIN dim_arret o ON f.stop_from = o.stop_id LEFT JOIN dim_arret d ON f.stop_to = d.stop_id)
SELECT circulation_id, segment_id, line_id, stop_from, stop_depart, ville_depart, stop_to, stop_arrivee, ville_arrivee,
       stop_depart || ' (' || ville_depart || ') → ' || stop_arrivee || ' (' || ville_arrivee || ')' AS trajet
FROM l
