SELECT server_name, login_name, host_name, count(*) AS n_logins,
       count(DISTINCT event_date) AS n_days, min(event_ts) AS first_login,
       max(event_ts) AS last_login,
       EXISTS (FROM folded_connections c
               WHERE c.is_dac AND c.server_name = l.server_name
                 AND c.login_name = l.login_name AND c.host_name = l.host_name) AS seen_before
FROM folded_logins l
WHERE is_dac
GROUP BY server_name, login_name, host_name
