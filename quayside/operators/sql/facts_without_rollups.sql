SELECT * EXCLUDE (usable) FROM typed_facts WHERE country NOT IN ('WORLD', 'WORLD (QUANTITY)', 'REST OF WORLD')
