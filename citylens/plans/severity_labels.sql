WITH g AS (SELECT gravite, count(*) AS n_rows FROM dim_accidents GROUP BY gravite),
f AS (SELECT *, translate(lower(trim(gravite)), 'éèêàîïôùç', 'eeeaiiouc') AS t FROM g)
SELECT gravite, n_rows,
       CAST(CASE WHEN t IN ('grave', 'tres grave', 'tres_grave', 'tresgrave', 'eleve', 'mortel', 'fatal') THEN 1
                 WHEN t IN ('faible', 'moyen', 'mineur', 'leger', 'legere', 'modere') THEN 0
                 WHEN regexp_matches(t, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                   THEN CASE WHEN CAST(t AS DOUBLE) >= 4 THEN 1 ELSE 0 END END AS INTEGER) AS severity_label,
       CAST(CASE gravite WHEN 'faible' THEN 1 WHEN 'moyen' THEN 2 WHEN 'élevé' THEN 3 WHEN 'grave' THEN 4
                         WHEN 'très grave' THEN 5 ELSE 2 END AS INTEGER) AS severity_score
FROM f
