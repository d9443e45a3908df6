WITH accounts AS (
    SELECT login_name,
           greatest(max(last_seen), (SELECT max(event_ts) FROM folded_logins l
                                     WHERE l.login_name = c.login_name)) AS last_active,
           count(DISTINCT server_name) AS n_servers, bool_or(is_dac) AS had_dac
    FROM folded_connections c
    WHERE login_name <> ''
    GROUP BY login_name
)
SELECT login_name, last_active, (DATE '2024-01-31' - last_active::DATE)::INT AS idle_days,
       n_servers, had_dac
FROM accounts
WHERE last_active < '2023-11-02'
