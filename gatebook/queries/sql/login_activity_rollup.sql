WITH attempts AS (
    SELECT event_date, server_name, database_name, host_name, true AS succeeded FROM folded_logins
    UNION ALL
    SELECT event_ts::DATE, server_name, database_name, host_name, false FROM folded_failed_logins
)
SELECT CASE grouping(event_date, server_name, database_name)
           WHEN 0 THEN 'database' WHEN 1 THEN 'server' WHEN 3 THEN 'day' ELSE 'total' END AS grain,
       event_date, server_name, database_name, count(*) FILTER (succeeded) AS n_successes,
       count(*) FILTER (NOT succeeded) AS n_failures, n_failures / count(*) AS failure_share,
       count(DISTINCT host_name) AS n_hosts
FROM attempts
GROUP BY ROLLUP (event_date, server_name, database_name)
HAVING count(*) > 0
