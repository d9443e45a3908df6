-- Each stored inventory row twice, seen at either of its times.
SELECT * EXCLUDE (first_seen, last_seen, fingerprint), unnest([first_seen, last_seen]) AS seen_at
FROM keyed_connections
