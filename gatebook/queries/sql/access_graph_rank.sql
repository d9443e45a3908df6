WITH RECURSIVE one_way AS (
    SELECT DISTINCT ['login', '', login_name] AS a,
           unnest([['host', '', host_name], ['database', server_name, database_name]]) AS b
    FROM folded_connections
    WHERE login_name <> '' AND host_name <> ''
), edges AS (
    SELECT *, count(*) OVER (PARTITION BY a) AS degree, count(DISTINCT a) OVER () AS n
    FROM (SELECT a, b FROM one_way UNION ALL SELECT b, a FROM one_way)
), scores(step, node, score) AS (
    SELECT DISTINCT 0, a, 1 / n FROM edges
    UNION ALL
    SELECT step + 1, b, 0.15 / n + 0.85 * sum(score / degree)
    FROM scores JOIN edges ON a = node
    WHERE step < 20
    GROUP BY step, b, n
)
SELECT node[1] AS node_kind, node[2] AS server_name, node[3] AS node_name, score
FROM scores
WHERE step = 20
