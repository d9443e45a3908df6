WITH kinds AS (
    SELECT *, string_split(client_address, '.') AS parts,
           CASE WHEN len(parts) = 4 AND list_bool_and([
                    try_cast(part AS UTINYINT)::VARCHAR IS NOT DISTINCT FROM part FOR part IN parts
                ]) THEN 'ipv4'
                WHEN client_address = '<local machine>' THEN 'local'
                WHEN client_address SIMILAR TO '[0-9a-fA-F.:]*' AND client_address LIKE '%:%:%'
                    THEN 'ipv6'
                ELSE 'other' END AS address_kind
    FROM keyed_failures
)
SELECT address_kind,
       if(address_kind = 'ipv4', array_to_string(parts[:3], '.') || '.0/24', '') AS subnet,
       count(*) AS n_failures, count(DISTINCT client_address) AS n_addresses,
       count(DISTINCT login_name) AS n_accounts
FROM kinds
GROUP BY ALL
