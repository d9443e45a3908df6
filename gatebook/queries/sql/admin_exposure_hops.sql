WITH RECURSIVE reached(login_name, hops, nearest_admin) USING KEY (login_name) AS (
    SELECT DISTINCT login_name, 0, login_name
    FROM folded_connections
    WHERE is_dac AND login_name <> '' AND host_name <> ''
    UNION ALL
    SELECT neighbour, min(hops) + 1, min(nearest_admin)
    FROM reached JOIN account_neighbours USING (login_name)
    WHERE neighbour NOT IN (SELECT login_name FROM recurring.reached)
    GROUP BY ALL
)
FROM reached
