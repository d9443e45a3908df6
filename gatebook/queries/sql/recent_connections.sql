SELECT *, (row_number() OVER (
           PARTITION BY server_name
           ORDER BY last_seen DESC, host_name, program_name, database_name, nt_user_name, login_name,
                    original_login_name, is_dac, first_seen, fingerprint))::INT AS row_rank
FROM stored_connections
QUALIFY row_rank <= 250
