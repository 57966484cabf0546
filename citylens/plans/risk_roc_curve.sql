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
s AS (SELECT taux AS score, severity_label AS actual FROM star WHERE taux IS NOT NULL AND severity_label IS NOT NULL),
tot AS (SELECT count(*) FILTER (WHERE actual = 1) AS P, count(*) FILTER (WHERE actual = 0) AS N FROM s),
d AS (SELECT DISTINCT score AS threshold FROM s)
SELECT d.threshold,
       CASE WHEN tot.N > 0 THEN (SELECT count(*) FROM s WHERE s.score >= d.threshold AND s.actual = 0) / tot.N END AS fpr,
       CASE WHEN tot.P > 0 THEN (SELECT count(*) FROM s WHERE s.score >= d.threshold AND s.actual = 1) / tot.P END AS tpr
FROM d CROSS JOIN tot
