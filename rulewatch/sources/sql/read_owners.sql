SELECT domain, table_name, tech_owner_email, table_threshold FROM data_owners
