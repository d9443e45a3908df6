WITH cut AS (
    SELECT *, message[:250] AS kept, greatest(length(rtrim(kept, ' ')) - 50, 1) AS near_end,
           coalesce(nullif(strpos(kept[near_end:], ':'), 0) + near_end - 1, 0) AS colon
    FROM shred_failures
)
SELECT server_name, file_name, file_offset, event_seq,
       replace(kept[colon + 2:colon + 51], ']', '') AS positional_address, client_address,
       positional_address IS DISTINCT FROM client_address AS differs
FROM cut JOIN parse_failure_messages USING (server_name, file_name, file_offset, event_seq)
