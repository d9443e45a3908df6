WITH programs AS (
    SELECT server_name, lower(rtrim(coalesce(program_name, ''), ' ')) AS program, is_pooled,
           count(event_ts) FILTER (NOT is_pooled) OVER (
               PARTITION BY server_name, program, date_trunc('minute', event_ts)) AS new_that_minute
    FROM named_logins
)
SELECT server_name, program AS program_name, count(*) AS n_logins,
       count(*) FILTER (is_pooled) AS n_pooled, n_pooled / n_logins AS pooled_share,
       max(new_that_minute) AS peak_new_per_minute
FROM programs
GROUP BY server_name, program
