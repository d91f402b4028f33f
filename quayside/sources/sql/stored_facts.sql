SELECT * FROM import_facts
