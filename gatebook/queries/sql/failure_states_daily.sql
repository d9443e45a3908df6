WITH states AS (
    SELECT *, try_cast(regexp_extract(
               event_data, '(?s)^<event .*?<data name="state">\s*<value>([^<]*)<.*</event>$', 1
           ) AS INT) AS state
    FROM keyed_failures
)
SELECT server_name, event_date, state, count(*) AS n_failures,
       count(DISTINCT login_name) AS n_accounts,
       count(*) / sum(count(*)) OVER (PARTITION BY server_name, event_date) AS day_share
FROM states
GROUP BY server_name, event_date, state
