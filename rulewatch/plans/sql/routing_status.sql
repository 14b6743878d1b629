SELECT 'digest' AS job, alert_key, status FROM $digest_routing_status
UNION ALL SELECT 'rate', alert_key, status FROM $rate_routing_status
UNION ALL SELECT 'volume', alert_key, status FROM $volume_routing_status
