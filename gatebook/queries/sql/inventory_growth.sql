WITH lives AS (
    SELECT server_name, date_trunc('month', first_seen) AS born, date_trunc('month', last_seen) AS gone
    FROM inventory_compact
), months AS (
    SELECT server_name,
           unnest(generate_series(min(born), max(gone), INTERVAL 1 MONTH))::DATE AS month_start
    FROM lives
    GROUP BY server_name
)
SELECT server_name, month_start, count(*) FILTER (born = month_start) AS first_seen_count,
       count(*) FILTER (gone = month_start) AS last_seen_count,
       count(*) FILTER (born <= month_start) AS total_identities,
       count(*) FILTER (month_start BETWEEN born AND gone) AS open_identities
FROM months JOIN lives USING (server_name)
GROUP BY ALL
