SELECT DISTINCT server_name, u.login_name AS failed_login, k.login_name AS known_login, n_failures
FROM unknown_login_failures u JOIN folded_connections k USING (server_name)
WHERE u.login_name <> '' AND k.login_name <> '' AND list_bool_or([
    u.login_name[:i] = k.login_name[:i] AND (
        u.login_name[i + 2:] IN (k.login_name[i + 1:], k.login_name[i + 2:])
        OR u.login_name[i + 1:] = k.login_name[i + 2:])
    FOR i IN range(length(u.login_name) + 1)])
