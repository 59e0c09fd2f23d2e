SELECT * EXCLUDE (origin) FROM changed_entries
