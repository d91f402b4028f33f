SELECT count(*) AS row_count FROM import_facts
