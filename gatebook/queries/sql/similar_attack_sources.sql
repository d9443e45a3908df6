WITH lists AS (
    SELECT client_address, list(DISTINCT lower(rtrim(login_name, ' '))) AS accounts
    FROM stored_failures
    GROUP BY ALL
    HAVING len(accounts) >= 5
)
SELECT a.client_address AS address_a, b.client_address AS address_b,
       len(list_intersect(a.accounts, b.accounts)) AS n_shared,
       n_shared / (len(a.accounts) + len(b.accounts) - n_shared) AS jaccard
FROM lists a JOIN lists b ON a.client_address < b.client_address
WHERE jaccard >= 0.5
