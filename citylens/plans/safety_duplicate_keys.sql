SELECT fk_zone, fk_accident, fk_crime, count(*) AS n_rows, count(DISTINCT safety_id) AS n_ids
FROM fact_safetyroad GROUP BY fk_zone, fk_accident, fk_crime HAVING count(*) > 1
