SELECT DISTINCT tech_owner_email, domain, table_name FROM data_owners
