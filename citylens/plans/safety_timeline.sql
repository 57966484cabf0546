WITH f AS (SELECT DISTINCT ON (safety_id) safety_id, date FROM fact_safetyroad),
h AS (SELECT count(date) > 0 AS has FROM f)
SELECT safety_id,
       CASE WHEN has THEN date ELSE CAST(DATE '2023-01-01' + CAST(row_number() OVER (ORDER BY safety_id) - 1 AS INTEGER) AS DATE) END
         AS event_date,
       NOT has AS invented
FROM f CROSS JOIN h
