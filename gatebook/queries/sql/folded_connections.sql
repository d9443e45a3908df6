-- The stored inventory rows with folded names.
SELECT unnest(id), first_seen, last_seen FROM keyed_connections
