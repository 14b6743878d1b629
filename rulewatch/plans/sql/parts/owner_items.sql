-- Each owner row once per item of its address list.
SELECT *
FROM (SELECT *, trim(unnest(string_split(tech_owner_email, ',')), ' ') AS recipient FROM $owner_thresholds)
WHERE recipient <> ''
