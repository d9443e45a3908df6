SELECT * EXCLUDE (id) FROM inventory_before_run
