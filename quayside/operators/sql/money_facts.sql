SELECT * FROM import_facts WHERE uom = 'Million $'
