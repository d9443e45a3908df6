WITH windows AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_ts) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM failed_login_log
)
SELECT server_name, client_address, window_start, count(*) AS n_failures,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM windows
GROUP BY ALL
HAVING n_failures >= 10
