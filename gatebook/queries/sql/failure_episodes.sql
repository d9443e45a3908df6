WITH marked AS (
    SELECT *, event_ts > INTERVAL 30 MINUTE + lag(event_ts) OVER (
               PARTITION BY server_name, client_address ORDER BY event_ts) AS follows_quiet
    FROM keyed_failures
), numbered AS (
    SELECT *, count(*) FILTER (follows_quiet) OVER (
               PARTITION BY server_name, client_address ORDER BY event_ts) AS episode
    FROM marked
)
SELECT server_name, client_address, min(event_ts) AS episode_start, max(event_ts) AS episode_end,
       count(*) AS n_failures, count(DISTINCT login_name) AS n_accounts
FROM numbered
GROUP BY server_name, client_address, episode
