WITH RECURSIVE direct AS (
    SELECT DISTINCT s.server_name, c.server_name AS depends_on
    FROM server_list s JOIN folded_connections c ON c.host_name = lower(rtrim(s.machine_name, ' '))
    WHERE c.host_name <> '' AND c.server_name <> s.server_name
), walks(server_name, depends_on, hops) AS (
    SELECT *, 1 FROM direct
    UNION
    SELECT w.server_name, d.depends_on, hops + 1
    FROM walks w JOIN direct d ON d.server_name = w.depends_on
    WHERE hops < (SELECT count(*) FROM server_list)
)
SELECT server_name, depends_on, min(hops) AS hops,
       EXISTS (FROM walks back
               WHERE back.server_name = w.depends_on AND back.depends_on = w.server_name) AS is_mutual
FROM walks w
WHERE server_name <> depends_on
GROUP BY server_name, depends_on
