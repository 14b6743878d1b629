SELECT DISTINCT * EXCLUDE (line_id, status) FROM $ingest_result_csv WHERE status = 'ok'
