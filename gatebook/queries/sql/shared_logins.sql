SELECT login_name, event_date, count(DISTINCT host_name) AS n_hosts,
       count(DISTINCT program_name) AS n_programs, count(DISTINCT server_name) AS n_servers,
       count(*) AS n_logins
FROM folded_logins
WHERE nt_user_name = '' AND login_name <> '' AND host_name <> ''
GROUP BY ALL
HAVING n_hosts >= 3
