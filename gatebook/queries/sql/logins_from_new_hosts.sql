SELECT login_name, host_name, min(event_ts) AS first_login,
       first(server_name ORDER BY event_ts, server_name) AS first_server, count(*) AS n_logins,
       (SELECT count(DISTINCT c.host_name) FROM folded_connections c
        WHERE c.login_name = l.login_name) AS known_hosts,
       host_name IN (SELECT host_name FROM folded_connections) AS host_is_known
FROM folded_logins l ANTI JOIN folded_connections USING (login_name, host_name)
WHERE login_name <> '' AND login_name IN (SELECT login_name FROM folded_connections)
GROUP BY login_name, host_name
