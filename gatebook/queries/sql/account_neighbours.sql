-- The pairs of accounts that have a host in common, each account with itself too.
WITH links AS (
    SELECT DISTINCT login_name, host_name
    FROM folded_connections
    WHERE login_name <> '' AND host_name <> ''
)
SELECT DISTINCT a.login_name, b.login_name AS neighbour FROM links a JOIN links b USING (host_name)
