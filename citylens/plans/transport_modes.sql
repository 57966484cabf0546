WITH m AS (
  SELECT DISTINCT CASE WHEN lower(trim(mode)) = 'metro' THEN 'métro'
                       WHEN lower(trim(mode)) = 'car' THEN 'voiture' ELSE lower(trim(mode)) END AS mode
  FROM dim_energietransport WHERE mode IS NOT NULL AND trim(mode) <> '')
SELECT mode, CAST(row_number() OVER (ORDER BY CASE mode WHEN 'bus' THEN 0 WHEN 'métro' THEN 1 WHEN 'tram' THEN 2
                                               WHEN 'voiture' THEN 3 ELSE 4 END, mode) AS INTEGER) AS position
FROM m
