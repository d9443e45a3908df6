WITH times AS (
    SELECT DISTINCT struct_pack(server_name, host_name, program_name, login_name, event_date) AS client,
           epoch_us(event_ts) AS micros
    FROM keyed_failures
), gaps AS (
    SELECT client, micros - lag(micros) OVER (PARTITION BY client ORDER BY micros) AS gap FROM times
), judged AS (
    SELECT client, count(gap) AS n_gaps, middle / 1e6 AS period_seconds,
           count(*) FILTER (abs(gap - middle) * 10 <= middle) / n_gaps AS steady_share
    FROM (SELECT *, quantile_disc(gap, 0.5) OVER (PARTITION BY client) AS middle FROM gaps)
    GROUP BY client, middle
)
SELECT unnest(client), n_gaps, period_seconds, steady_share
FROM judged
WHERE n_gaps >= 9 AND period_seconds >= 30 AND steady_share >= 0.8
