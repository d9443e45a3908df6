WITH RECURSIVE labels(login_name, cluster_id) USING KEY (login_name) AS (
    SELECT DISTINCT login_name, login_name FROM account_neighbours
    UNION ALL
    SELECT n.neighbour, min(l.cluster_id)
    FROM labels l
    JOIN account_neighbours n USING (login_name)
    JOIN recurring.labels known ON known.login_name = n.neighbour
    WHERE l.cluster_id < known.cluster_id
    GROUP BY ALL
), sizes AS (
    SELECT cluster_id, count(DISTINCT login_name) AS n_accounts, count(DISTINCT host_name) AS n_hosts
    FROM labels JOIN folded_connections USING (login_name)
    WHERE host_name <> ''
    GROUP BY ALL
)
SELECT login_name, sizes.* FROM labels JOIN sizes USING (cluster_id)
