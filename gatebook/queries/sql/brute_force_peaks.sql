WITH levels AS (
    SELECT *, count(*) OVER (
               PARTITION BY server_name, client_address, login_name ORDER BY event_ts
               RANGE INTERVAL 5 MINUTE - INTERVAL 1 MICROSECOND PRECEDING) AS in_window
    FROM keyed_failures
)
SELECT server_name, client_address, login_name, max(in_window) AS peak_failures,
       first(event_ts ORDER BY in_window DESC, event_ts) AS peak_ts,
       min(event_ts) FILTER (in_window >= 10) AS first_alert_ts, count(*) AS n_failures
FROM levels
GROUP BY ALL
HAVING peak_failures >= 10
