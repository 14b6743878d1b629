SELECT domain, row_count, rows_html FROM $render_digest_tables
