SELECT * EXCLUDE (usable) FROM typed_facts
