SELECT DISTINCT domain, recipient FROM $owner_items WHERE domain IS NOT NULL
