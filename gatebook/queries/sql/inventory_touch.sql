WITH judged AS (
    SELECT *, (SELECT first(event_ts ORDER BY event_date DESC, event_ts)
               FROM keyed_logins l
               WHERE l.id = c.id AND c.first_seen < event_ts AND c.last_seen < event_date) AS back_at
    FROM keyed_connections c
)
SELECT * EXCLUDE (id, spelling, rule_fingerprint, back_at)
         REPLACE (coalesce(back_at, last_seen) AS last_seen),
       back_at IS NOT NULL AS touched
FROM judged
