WITH renames AS (
    SELECT server_name, old_name, database_name AS new_name
    FROM (
        SELECT server_name, lower(rtrim(database_name, ' ')) AS old_name,
               min(database_id) AS database_id
        FROM db_catalog
        GROUP BY ALL
    )
    JOIN db_catalog_later USING (server_name, database_id)
    WHERE length(database_name) <= 128 AND lower(rtrim(database_name, ' ')) <> old_name
), sightings AS (
    SELECT s.server_name, is_dac, seen_at, new_name,
           [host_name, program_name, coalesce(new_name, database_name), nt_user_name, login_name,
            original_login_name] AS written,
           [lower(rtrim(name, ' ')) FOR name IN written] AS folded
    FROM stored_sightings s
    LEFT JOIN renames r ON r.server_name = s.server_name AND old_name = s.id.database_name
)
SELECT server_name, written[1] AS host_name, written[2] AS program_name,
       written[3] AS database_name, written[4] AS nt_user_name, written[5] AS login_name,
       written[6] AS original_login_name, is_dac, seen_at AS first_seen,
       first(seen_at) OVER (same ORDER BY seen_at::DATE DESC, seen_at) AS last_seen,
       ('0x' || md5(array_to_string(folded, '|') || '|' || is_dac::INT)[:8])::BIGINT AS fingerprint,
       count(*) OVER same // 2 AS merged_rows, count(new_name) OVER same // 2 AS renamed_rows
FROM sightings
WINDOW same AS (PARTITION BY server_name, folded, is_dac)
QUALIFY row_number() OVER (same ORDER BY seen_at, written) = 1
