-- With all events in one batch, an identity's earliest login is the one that raises its alert.
SELECT unnest(id), seen_at
FROM (
    SELECT id, min(event_ts) AS seen_at
    FROM keyed_logins ANTI JOIN keyed_connections USING (id)
    GROUP BY id
)
