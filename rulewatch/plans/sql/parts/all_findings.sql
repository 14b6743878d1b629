SELECT *, upper(data_dmn) AS domain
FROM $dated_results JOIN rule_catalog USING (rule_id)
WHERE partly_failed AND upper(data_dmn) IN (SELECT domain FROM $active_domains)
