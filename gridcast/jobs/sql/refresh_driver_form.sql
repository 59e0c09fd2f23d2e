WITH qualifying AS (SELECT * FROM changed_entries)
SELECT * FROM {asof_driver_form}
