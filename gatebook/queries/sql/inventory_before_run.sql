-- The stored inventory with one row per identity.
SELECT server_name, host_name, program_name, database_name, nt_user_name, login_name,
       original_login_name, is_dac, seen_at AS first_seen,
       first(seen_at) OVER (PARTITION BY id ORDER BY seen_at::DATE DESC, seen_at) AS last_seen,
       rule_fingerprint AS fingerprint, count(*) OVER (PARTITION BY id) // 2 AS merged_rows, id
FROM stored_sightings
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seen_at, spelling) = 1
