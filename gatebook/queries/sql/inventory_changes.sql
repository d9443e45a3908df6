SELECT unnest(id), if(b.first_seen IS NULL, 'inserted', 'updated') AS change_type,
       b.first_seen AS old_first_seen, b.last_seen AS old_last_seen,
       a.first_seen AS new_first_seen, a.last_seen AS new_last_seen
FROM inventory_after_run a LEFT JOIN inventory_before_run b USING (id)
WHERE files = 'rollover'
  AND (a.first_seen IS DISTINCT FROM b.first_seen OR a.last_seen IS DISTINCT FROM b.last_seen)
