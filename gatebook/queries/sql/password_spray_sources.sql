SELECT client_address, event_date, count(DISTINCT login_name) AS n_accounts, count(*) AS n_failures,
       count(DISTINCT server_name) AS n_servers, min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM keyed_failures
GROUP BY ALL
HAVING n_accounts >= 8 AND n_failures <= 3 * n_accounts
