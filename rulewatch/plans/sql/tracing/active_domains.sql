SELECT DISTINCT upper(data_dmn) AS domain FROM $active_catalog_rows
