WITH counted AS (
    SELECT server_name, date_trunc('hour', event_ts) AS hour_start, count(*) AS n
    FROM keyed_failures
    GROUP BY ALL
), every_hour AS (
    SELECT server_name, unnest(generate_series(
               (SELECT min(hour_start) FROM counted), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM counted
    GROUP BY server_name
)
SELECT server_name, hour_start, coalesce(n, 0) AS n_failures,
       avg(n_failures) OVER baseline AS baseline_mean,
       stddev_pop(n_failures) OVER baseline AS baseline_stddev
FROM every_hour LEFT JOIN counted USING (server_name, hour_start)
WINDOW baseline AS (
    PARTITION BY server_name ORDER BY hour_start ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER baseline = 168
    AND n_failures >= 10 AND n_failures > baseline_mean + 4 * baseline_stddev
