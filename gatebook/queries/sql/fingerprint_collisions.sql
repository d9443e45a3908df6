WITH identities AS (
    SELECT id, rule_fingerprint AS fingerprint, count(first_seen) > 0 AS is_stored
    FROM (FROM keyed_connections UNION ALL BY NAME FROM keyed_logins)
    GROUP BY ALL
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY id.server_name, fingerprint) AS group_size FROM identities
)
SELECT unnest(id), fingerprint, group_size, is_stored FROM sized WHERE group_size > 1
