SELECT request_id, ts, CAST(timezone('UTC', ts) AS DATE) AS day, method, endpoint, status, duration_ms, objective,
       model_version, input_json, output_json
FROM (SELECT DISTINCT ON (request_id) * FROM api_log)
