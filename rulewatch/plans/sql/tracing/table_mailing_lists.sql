SELECT table_name, string_agg(DISTINCT recipient, ', ' ORDER BY recipient) AS to_header
FROM $owner_items
WHERE table_name IS NOT NULL
GROUP BY table_name
