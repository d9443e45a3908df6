SELECT event_date,
       (row_number() OVER (PARTITION BY event_date ORDER BY count(*) DESC, client_address))::INT
           AS row_rank,
       client_address, count(*) AS n_failures, count(DISTINCT server_name) AS n_servers,
       count(DISTINCT login_name) AS n_accounts
FROM keyed_failures
GROUP BY event_date, client_address
QUALIFY row_rank <= 10
