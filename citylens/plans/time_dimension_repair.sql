WITH g AS (SELECT time_id, first(annee) AS annee, first(mois) AS mois, first(jour) AS jour, first(heure) AS heure,
                  min(year(date)) AS ymin, max(year(date)) AS ymax FROM dim_time GROUP BY time_id),
p AS (SELECT *, regexp_extract(trim(heure), '^(\d{1,2}):(\d{2})(?::(\d{2}))?$', ['h', 'm', 's']) AS x FROM g),
q AS (SELECT *, TRY_CAST(x.h AS INTEGER) AS hh, TRY_CAST(x.m AS INTEGER) AS mi,
             CASE WHEN x.s = '' THEN 0 ELSE TRY_CAST(x.s AS INTEGER) END AS ss FROM p),
o AS (SELECT *, coalesce(hh < 24 AND mi < 60 AND ss < 60 AND x.h <> '', false) AS ok FROM q)
SELECT time_id,
       TRY(make_timestamp(annee, mois, least(greatest(jour, 1), 28), CASE WHEN ok THEN hh ELSE 0 END,
                          CASE WHEN ok THEN mi ELSE 0 END, CASE WHEN ok THEN ss ELSE 0 END)) AS ts_clamped,
       TRY(make_timestamp(annee, mois, jour, CASE WHEN ok THEN hh ELSE 0 END, CASE WHEN ok THEN mi ELSE 0 END,
                          CASE WHEN ok THEN ss ELSE 0 END)) AS ts_strict,
       coalesce(ymin >= 1900 AND ymax <= 2100, false) AS date_valid
FROM o
