WITH c AS (
  SELECT 'api_log' AS table_name, 'request_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "request_id" IS NULL) AS n_null, false AS critical FROM api_log
  UNION ALL SELECT 'api_log' AS table_name, 'ts' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "ts" IS NULL) AS n_null, false AS critical FROM api_log
  UNION ALL SELECT 'api_log' AS table_name, 'method' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "method" IS NULL) AS n_null, false AS critical FROM api_log
  UNION ALL SELECT 'api_log' AS table_name, 'endpoint' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "endpoint" IS NULL) AS n_null, false AS critical FROM api_log
  UNION ALL SELECT 'api_log' AS table_name, 'status' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "status" IS NULL) AS n_null, false AS critical FROM api_log
  UNION ALL SELECT 'api_log' AS table_name, 'duration_ms' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "duration_ms" IS NULL OR isnan("duration_ms")) AS n_null, false AS critical FROM api_log
  UNION ALL SELECT 'api_log' AS table_name, 'objective' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "objective" IS NULL) AS n_null, false AS critical FROM api_log
  UNION ALL SELECT 'api_log' AS table_name, 'model_version' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "model_version" IS NULL) AS n_null, false AS critical FROM api_log
  UNION ALL SELECT 'api_log' AS table_name, 'input_json' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "input_json" IS NULL) AS n_null, false AS critical FROM api_log
  UNION ALL SELECT 'api_log' AS table_name, 'output_json' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "output_json" IS NULL) AS n_null, false AS critical FROM api_log
  UNION ALL SELECT 'dim_accidents' AS table_name, 'accident_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "accident_id" IS NULL) AS n_null, false AS critical FROM dim_accidents
  UNION ALL SELECT 'dim_accidents' AS table_name, 'type' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "type" IS NULL) AS n_null, false AS critical FROM dim_accidents
  UNION ALL SELECT 'dim_accidents' AS table_name, 'gravite' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "gravite" IS NULL) AS n_null, false AS critical FROM dim_accidents
  UNION ALL SELECT 'dim_arret' AS table_name, 'stop_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "stop_id" IS NULL) AS n_null, false AS critical FROM dim_arret
  UNION ALL SELECT 'dim_arret' AS table_name, 'stop_nom' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "stop_nom" IS NULL) AS n_null, false AS critical FROM dim_arret
  UNION ALL SELECT 'dim_arret' AS table_name, 'ville' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "ville" IS NULL) AS n_null, false AS critical FROM dim_arret
  UNION ALL SELECT 'dim_delinquence' AS table_name, 'crime_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "crime_id" IS NULL) AS n_null, false AS critical FROM dim_delinquence
  UNION ALL SELECT 'dim_delinquence' AS table_name, 'categorie' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "categorie" IS NULL) AS n_null, false AS critical FROM dim_delinquence
  UNION ALL SELECT 'dim_delinquence' AS table_name, 'periode_mois' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "periode_mois" IS NULL) AS n_null, false AS critical FROM dim_delinquence
  UNION ALL SELECT 'dim_energietransport' AS table_name, 'energy_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "energy_id" IS NULL) AS n_null, false AS critical FROM dim_energietransport
  UNION ALL SELECT 'dim_energietransport' AS table_name, 'date' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "date" IS NULL) AS n_null, false AS critical FROM dim_energietransport
  UNION ALL SELECT 'dim_energietransport' AS table_name, 'annee' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "annee" IS NULL) AS n_null, false AS critical FROM dim_energietransport
  UNION ALL SELECT 'dim_energietransport' AS table_name, 'mois' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "mois" IS NULL) AS n_null, false AS critical FROM dim_energietransport
  UNION ALL SELECT 'dim_energietransport' AS table_name, 'mode' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "mode" IS NULL) AS n_null, false AS critical FROM dim_energietransport
  UNION ALL SELECT 'dim_energietransport' AS table_name, 'energie_sk' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "energie_sk" IS NULL) AS n_null, false AS critical FROM dim_energietransport
  UNION ALL SELECT 'dim_time' AS table_name, 'time_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "time_id" IS NULL) AS n_null, false AS critical FROM dim_time
  UNION ALL SELECT 'dim_time' AS table_name, 'annee' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "annee" IS NULL) AS n_null, false AS critical FROM dim_time
  UNION ALL SELECT 'dim_time' AS table_name, 'mois' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "mois" IS NULL) AS n_null, false AS critical FROM dim_time
  UNION ALL SELECT 'dim_time' AS table_name, 'jour' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "jour" IS NULL) AS n_null, false AS critical FROM dim_time
  UNION ALL SELECT 'dim_time' AS table_name, 'heure' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "heure" IS NULL) AS n_null, false AS critical FROM dim_time
  UNION ALL SELECT 'dim_time' AS table_name, 'periode' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "periode" IS NULL) AS n_null, false AS critical FROM dim_time
  UNION ALL SELECT 'dim_time' AS table_name, 'date' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "date" IS NULL) AS n_null, false AS critical FROM dim_time
  UNION ALL SELECT 'dim_zone' AS table_name, 'zone_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "zone_id" IS NULL) AS n_null, true AS critical FROM dim_zone
  UNION ALL SELECT 'dim_zone' AS table_name, 'zone_nom' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "zone_nom" IS NULL) AS n_null, true AS critical FROM dim_zone
  UNION ALL SELECT 'dim_zone' AS table_name, 'ville' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "ville" IS NULL) AS n_null, false AS critical FROM dim_zone
  UNION ALL SELECT 'dim_zone' AS table_name, 'region' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "region" IS NULL) AS n_null, false AS critical FROM dim_zone
  UNION ALL SELECT 'dim_zone' AS table_name, 'pays' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "pays" IS NULL) AS n_null, false AS critical FROM dim_zone
  UNION ALL SELECT 'dim_zone' AS table_name, 'zone_sk' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "zone_sk" IS NULL) AS n_null, false AS critical FROM dim_zone
  UNION ALL SELECT 'fact_circulation' AS table_name, 'circulation_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "circulation_id" IS NULL) AS n_null, false AS critical FROM fact_circulation
  UNION ALL SELECT 'fact_circulation' AS table_name, 'fk_trafic' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "fk_trafic" IS NULL) AS n_null, false AS critical FROM fact_circulation
  UNION ALL SELECT 'fact_circulation' AS table_name, 'fk_zone' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "fk_zone" IS NULL) AS n_null, true AS critical FROM fact_circulation
  UNION ALL SELECT 'fact_circulation' AS table_name, 'fk_time' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "fk_time" IS NULL OR isnan("fk_time")) AS n_null, false AS critical FROM fact_circulation
  UNION ALL SELECT 'fact_circulation' AS table_name, 'segment_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "segment_id" IS NULL) AS n_null, false AS critical FROM fact_circulation
  UNION ALL SELECT 'fact_circulation' AS table_name, 'line_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "line_id" IS NULL) AS n_null, false AS critical FROM fact_circulation
  UNION ALL SELECT 'fact_circulation' AS table_name, 'stop_from' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "stop_from" IS NULL) AS n_null, false AS critical FROM fact_circulation
  UNION ALL SELECT 'fact_circulation' AS table_name, 'stop_to' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "stop_to" IS NULL) AS n_null, false AS critical FROM fact_circulation
  UNION ALL SELECT 'fact_circulation' AS table_name, 'vitesse' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "vitesse" IS NULL OR isnan("vitesse")) AS n_null, false AS critical FROM fact_circulation
  UNION ALL SELECT 'fact_circulation' AS table_name, 'temps_trajet_min' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "temps_trajet_min" IS NULL OR isnan("temps_trajet_min")) AS n_null, false AS critical FROM fact_circulation
  UNION ALL SELECT 'fact_circulation' AS table_name, 'congestion_index' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "congestion_index" IS NULL) AS n_null, false AS critical FROM fact_circulation
  UNION ALL SELECT 'fact_circulation' AS table_name, 'loaded_at' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "loaded_at" IS NULL) AS n_null, false AS critical FROM fact_circulation
  UNION ALL SELECT 'fact_energieconsomation' AS table_name, 'conso_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "conso_id" IS NULL) AS n_null, false AS critical FROM fact_energieconsomation
  UNION ALL SELECT 'fact_energieconsomation' AS table_name, 'fk_emco2' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "fk_emco2" IS NULL) AS n_null, false AS critical FROM fact_energieconsomation
  UNION ALL SELECT 'fact_energieconsomation' AS table_name, 'fk_zone' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "fk_zone" IS NULL) AS n_null, true AS critical FROM fact_energieconsomation
  UNION ALL SELECT 'fact_energieconsomation' AS table_name, 'fk_ligne' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "fk_ligne" IS NULL) AS n_null, false AS critical FROM fact_energieconsomation
  UNION ALL SELECT 'fact_energieconsomation' AS table_name, 'fk_arret' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "fk_arret" IS NULL) AS n_null, false AS critical FROM fact_energieconsomation
  UNION ALL SELECT 'fact_energieconsomation' AS table_name, 'fk_station_metric' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "fk_station_metric" IS NULL) AS n_null, false AS critical FROM fact_energieconsomation
  UNION ALL SELECT 'fact_energieconsomation' AS table_name, 'fk_energie' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "fk_energie" IS NULL) AS n_null, false AS critical FROM fact_energieconsomation
  UNION ALL SELECT 'fact_energieconsomation' AS table_name, 'activity_value' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "activity_value" IS NULL OR isnan("activity_value")) AS n_null, false AS critical FROM fact_energieconsomation
  UNION ALL SELECT 'fact_energieconsomation' AS table_name, 'emission_factor' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "emission_factor" IS NULL OR isnan("emission_factor")) AS n_null, false AS critical FROM fact_energieconsomation
  UNION ALL SELECT 'fact_energieconsomation' AS table_name, 'co2_kg' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "co2_kg" IS NULL OR isnan("co2_kg")) AS n_null, false AS critical FROM fact_energieconsomation
  UNION ALL SELECT 'fact_energieconsomation' AS table_name, 'dechets_kg' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "dechets_kg" IS NULL OR isnan("dechets_kg")) AS n_null, false AS critical FROM fact_energieconsomation
  UNION ALL SELECT 'fact_energieconsomation' AS table_name, 'station_kwh' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "station_kwh" IS NULL OR isnan("station_kwh")) AS n_null, false AS critical FROM fact_energieconsomation
  UNION ALL SELECT 'fact_energieconsomation' AS table_name, 'energie_kwh' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "energie_kwh" IS NULL OR isnan("energie_kwh")) AS n_null, false AS critical FROM fact_energieconsomation
  UNION ALL SELECT 'fact_pollution' AS table_name, 'pollution_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "pollution_id" IS NULL) AS n_null, false AS critical FROM fact_pollution
  UNION ALL SELECT 'fact_pollution' AS table_name, 'fk_zone' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "fk_zone" IS NULL) AS n_null, true AS critical FROM fact_pollution
  UNION ALL SELECT 'fact_pollution' AS table_name, 'fk_time' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "fk_time" IS NULL) AS n_null, false AS critical FROM fact_pollution
  UNION ALL SELECT 'fact_pollution' AS table_name, 'pm_25' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "pm_25" IS NULL OR isnan("pm_25")) AS n_null, false AS critical FROM fact_pollution
  UNION ALL SELECT 'fact_pollution' AS table_name, 'no2' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "no2" IS NULL OR isnan("no2")) AS n_null, false AS critical FROM fact_pollution
  UNION ALL SELECT 'fact_pollution' AS table_name, 'aqi_index' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "aqi_index" IS NULL OR isnan("aqi_index")) AS n_null, false AS critical FROM fact_pollution
  UNION ALL SELECT 'fact_safetyroad' AS table_name, 'safety_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "safety_id" IS NULL) AS n_null, false AS critical FROM fact_safetyroad
  UNION ALL SELECT 'fact_safetyroad' AS table_name, 'fk_zone' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "fk_zone" IS NULL) AS n_null, true AS critical FROM fact_safetyroad
  UNION ALL SELECT 'fact_safetyroad' AS table_name, 'fk_accident' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "fk_accident" IS NULL) AS n_null, false AS critical FROM fact_safetyroad
  UNION ALL SELECT 'fact_safetyroad' AS table_name, 'fk_crime' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "fk_crime" IS NULL) AS n_null, false AS critical FROM fact_safetyroad
  UNION ALL SELECT 'fact_safetyroad' AS table_name, 'volume' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "volume" IS NULL OR isnan("volume")) AS n_null, false AS critical FROM fact_safetyroad
  UNION ALL SELECT 'fact_safetyroad' AS table_name, 'taux_1000' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "taux_1000" IS NULL) AS n_null, false AS critical FROM fact_safetyroad
  UNION ALL SELECT 'fact_safetyroad' AS table_name, 'date' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "date" IS NULL) AS n_null, false AS critical FROM fact_safetyroad
  UNION ALL SELECT 'fact_safetyroad' AS table_name, 'usager_vulnerable' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "usager_vulnerable" IS NULL) AS n_null, false AS critical FROM fact_safetyroad
  UNION ALL SELECT 'trace_exports' AS table_name, 'export_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "export_id" IS NULL) AS n_null, false AS critical FROM trace_exports
  UNION ALL SELECT 'trace_exports' AS table_name, 'session_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "session_id" IS NULL) AS n_null, false AS critical FROM trace_exports
  UNION ALL SELECT 'trace_exports' AS table_name, 'file_name' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "file_name" IS NULL) AS n_null, false AS critical FROM trace_exports
  UNION ALL SELECT 'trace_exports' AS table_name, 'exported_at' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "exported_at" IS NULL) AS n_null, false AS critical FROM trace_exports
  UNION ALL SELECT 'trace_exports' AS table_name, 'events' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "events" IS NULL) AS n_null, false AS critical FROM trace_exports)
SELECT table_name, column_name, n_rows, n_null, 100.0 * n_null / n_rows AS null_pct, critical FROM c
