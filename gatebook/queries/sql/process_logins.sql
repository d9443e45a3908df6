SELECT * EXCLUDE (files, id) FROM inventory_after_run WHERE files = 'rollover'
