WITH prof AS (
WITH f AS (SELECT DISTINCT ON (safety_id) * FROM fact_safetyroad),
z AS (SELECT zone_id, arg_max(zone_nom, zone_sk) AS zone_nom FROM dim_zone GROUP BY zone_id),
a AS (SELECT accident_id, type AS accident_type, gravite FROM dim_accidents
      QUALIFY row_number() OVER (PARTITION BY accident_id ORDER BY gravite NULLS LAST) = 1),
c AS (SELECT crime_id, categorie,
             CASE WHEN length(regexp_replace(coalesce(periode_mois, ''), '[^0-9]', '', 'g')) >= 6
                  THEN TRY(make_date(CAST(substr(regexp_replace(periode_mois, '[^0-9]', '', 'g'), 1, 4) AS INTEGER),
                                     CAST(substr(regexp_replace(periode_mois, '[^0-9]', '', 'g'), 5, 2) AS INTEGER), 1)) END AS c_month
      FROM dim_delinquence),
k AS (SELECT f.*,
             CASE WHEN regexp_matches(trim(fk_crime), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                       AND CAST(trim(fk_crime) AS DOUBLE) = floor(CAST(trim(fk_crime) AS DOUBLE))
                  THEN CAST(CAST(trim(fk_crime) AS DOUBLE) AS BIGINT) END AS crime_key,
             replace(regexp_replace(taux_1000, '\s', '', 'g'), ',', '.') AS taux_txt
      FROM f),
j AS (SELECT k.*, z.zone_nom, a.accident_type, a.gravite, c.categorie, c.c_month,
             translate(lower(trim(a.gravite)), 'éèêàîïôùç', 'eeeaiiouc') AS g
      FROM k LEFT JOIN z ON k.fk_zone = z.zone_id LEFT JOIN a ON k.fk_accident = a.accident_id
             LEFT JOIN c ON k.crime_key = c.crime_id),
star AS (
SELECT safety_id, fk_zone AS zone_id, zone_nom, accident_type, gravite,
       CAST(CASE WHEN g IN ('grave', 'tres grave', 'tres_grave', 'tresgrave', 'eleve', 'mortel', 'fatal') THEN 1
                 WHEN g IN ('faible', 'moyen', 'mineur', 'leger', 'legere', 'modere') THEN 0
                 WHEN regexp_matches(g, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                   THEN CASE WHEN CAST(g AS DOUBLE) >= 4 THEN 1 ELSE 0 END END AS INTEGER) AS severity_label,
       CAST(CASE gravite WHEN 'faible' THEN 1 WHEN 'moyen' THEN 2 WHEN 'élevé' THEN 3 WHEN 'grave' THEN 4
                         WHEN 'très grave' THEN 5 ELSE 2 END AS INTEGER) AS severity_score,
       crime_key AS crime_id, categorie, volume,
       CASE WHEN regexp_matches(taux_txt, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(taux_txt AS DOUBLE) END AS taux,
       usager_vulnerable, coalesce(date, c_month) AS event_date, CAST(year(coalesce(date, c_month)) AS INTEGER) AS year,
       CAST(month(coalesce(date, c_month)) AS INTEGER) AS month
FROM j),
zr AS (SELECT 'zone' AS level, zone_id, avg(volume) AS volume_mean, avg(taux) AS taux_mean,
              coalesce(mode(zone_nom ORDER BY zone_nom), 'unknown') AS zone_nom,
              coalesce(mode(accident_type ORDER BY accident_type), 'unknown') AS accident_type,
              coalesce(mode(categorie ORDER BY categorie), 'unknown') AS categorie
       FROM star WHERE zone_id IS NOT NULL GROUP BY zone_id),
ar AS (SELECT 'all' AS level, mode(zone_id ORDER BY zone_id) AS zone_id, avg(volume) AS volume_mean, avg(taux) AS taux_mean,
              coalesce(mode(zone_nom ORDER BY zone_nom), 'unknown') AS zone_nom,
              coalesce(mode(accident_type ORDER BY accident_type), 'unknown') AS accident_type,
              coalesce(mode(categorie ORDER BY categorie), 'unknown') AS categorie
       FROM star)
SELECT * FROM (SELECT * FROM zr UNION ALL SELECT * FROM ar) WHERE volume_mean IS NOT NULL AND taux_mean IS NOT NULL
),
l AS (SELECT DISTINCT ON (request_id) * FROM api_log WHERE objective = '3'),
j AS (SELECT request_id, CASE WHEN json_valid(input_json) AND json_type(input_json) = 'OBJECT' THEN CAST(input_json AS JSON) END AS v
      FROM l),
q AS (SELECT request_id,
             CASE WHEN json_type(v, '$.zone_id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$.zone_id') AS BIGINT) END AS zone_id,
             CASE WHEN json_type(v, '$.volume') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$.volume') AS DOUBLE) END AS vol,
             CASE WHEN json_type(v, '$.taux_1000') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$.taux_1000') AS DOUBLE)
                  WHEN json_type(v, '$.taux_1000') = 'VARCHAR'
                       AND regexp_matches(replace(regexp_replace(json_extract_string(v, '$.taux_1000'), '\s', '', 'g'), ',', '.'),
                                          '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                    THEN CAST(replace(regexp_replace(json_extract_string(v, '$.taux_1000'), '\s', '', 'g'), ',', '.') AS DOUBLE) END AS tx
      FROM j),
z AS (SELECT * FROM prof WHERE level = 'zone'),
a AS (SELECT * FROM prof WHERE level = 'all')
SELECT q.request_id, q.zone_id, CASE WHEN z.zone_id IS NOT NULL THEN 'zone' ELSE 'all' END AS profile_level,
       coalesce(q.vol, CASE WHEN z.zone_id IS NOT NULL THEN z.volume_mean ELSE a.volume_mean END) AS volume,
       coalesce(q.tx, CASE WHEN z.zone_id IS NOT NULL THEN z.taux_mean ELSE a.taux_mean END) AS taux,
       CASE WHEN z.zone_id IS NOT NULL THEN z.zone_nom ELSE a.zone_nom END AS zone_nom,
       CASE WHEN z.zone_id IS NOT NULL THEN z.accident_type ELSE a.accident_type END AS accident_type,
       CASE WHEN z.zone_id IS NOT NULL THEN z.categorie ELSE a.categorie END AS categorie
FROM q LEFT JOIN z ON q.zone_id = z.zone_id CROSS JOIN a
