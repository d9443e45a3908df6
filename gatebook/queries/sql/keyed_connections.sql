-- The stored inventory rows with their folded identity as the struct id.
SELECT *,
       struct_pack(
           server_name,
           host_name := lower(rtrim(host_name, ' ')),
           program_name := lower(rtrim(program_name, ' ')),
           database_name := lower(rtrim(database_name, ' ')),
           nt_user_name := lower(rtrim(nt_user_name, ' ')),
           login_name := lower(rtrim(login_name, ' ')),
           original_login_name := lower(rtrim(original_login_name, ' ')),
           is_dac := is_dac
       ) AS id,
       [host_name, program_name, database_name, nt_user_name, login_name, original_login_name]
           AS spelling,
       ('0x' || md5(
           array_to_string([lower(rtrim(name, ' ')) FOR name IN spelling], '|') || '|' || is_dac::INT
       )[:8])::BIGINT AS rule_fingerprint
FROM stored_connections
