WITH cut AS (
    SELECT *, message[strpos(lower(message), 'login failed for ') + 17:] AS after_lead,
           string_split(after_lead, '''') AS quoted,
           string_split(rtrim(message, ' '), '[CLIENT: ') AS marked
    FROM shred_failures
)
SELECT server_name, file_name, file_offset, event_seq,
       CASE WHEN len(quoted) > 2 AND length(quoted[2]) < 150 THEN quoted[2] END AS login_name,
       CASE WHEN len(marked) > 1 AND ends_with(marked[-1], ']') THEN left(marked[-1], -1) END
           AS client_address
FROM cut
