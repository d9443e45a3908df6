SELECT regexp_replace(regexp_replace(
           id.program_name, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}', '#', 'g'
       ), '[0-9]+', '#', 'g') AS name_pattern,
       count(DISTINCT id.program_name) AS n_variants, count(DISTINCT id) AS n_identities,
       count(DISTINCT server_name) AS n_servers, min(id.program_name) AS example_name
FROM keyed_connections
GROUP BY ALL
HAVING n_variants >= 3
