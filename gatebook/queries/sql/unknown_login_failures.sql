SELECT server_name, login_name, count(*) AS n_failures,
       count(DISTINCT client_address) AS n_addresses,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts,
       login_name IN (SELECT login_name FROM folded_connections) AS known_elsewhere
FROM keyed_failures ANTI JOIN folded_connections USING (server_name, login_name)
GROUP BY server_name, login_name
