SELECT domain, count(*) AS recipient_count, string_agg(recipient, ', ' ORDER BY recipient) AS to_header
FROM $owner_addresses
GROUP BY domain
