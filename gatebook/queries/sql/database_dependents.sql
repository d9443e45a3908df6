SELECT server_name, database_name, count(DISTINCT host_name) AS n_hosts,
       count(DISTINCT program_name) AS n_programs, count(DISTINCT login_name) AS n_accounts,
       min(first_seen) AS first_seen, max(last_seen) AS last_seen,
       (SELECT program_name FROM folded_connections p
        WHERE p.server_name = c.server_name AND p.database_name = c.database_name
        GROUP BY ALL ORDER BY count(DISTINCT host_name) DESC, program_name LIMIT 1) AS top_program,
       EXISTS (FROM db_catalog d
               WHERE d.server_name = c.server_name
                 AND lower(rtrim(d.database_name, ' ')) = c.database_name) AS in_catalog
FROM folded_connections c
GROUP BY server_name, database_name
