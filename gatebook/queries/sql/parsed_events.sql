-- The well-formed events, with a map from 'child/name/element' to the first such node's text.
WITH documents AS (
    FROM distinct_events
    WHERE regexp_full_match(event_data, '<event [^>]*>.*</event>', 's')
), children AS (
    SELECT server_name, file_name, file_offset, event_seq,
           unnest(found) AS child, generate_subscripts(found, 1) AS place
    FROM (
        SELECT *, regexp_extract_all(event_data, '(?s)<(?:data|action) .*?</(?:data|action)>') AS found
        FROM documents
    )
), elements AS (
    SELECT * EXCLUDE (child),
           regexp_replace(child, '(?s)<(\w+) name="([^"]*)".*', '\1/\2/') AS parent,
           unnest(regexp_extract_all(child, '(?s)<(?:value|text)(?:/>|>.*?</(?:value|text)>)')) AS node
    FROM children
), pieces AS (
    SELECT *, parent || regexp_extract(node, '\w+') AS path,
           regexp_extract_all(
               regexp_extract(node, '(?s)^<\w+>(.*)</', 1), '(?s)<!\[CDATA\[.*?\]\]>|&[^;]+;|[^<&]+'
           ) AS parts
    FROM elements
), decoded AS (
    SELECT server_name, file_name, file_offset, event_seq, path,
           arg_min(coalesce(array_to_string([
               CASE WHEN part LIKE '<![CDATA[%' THEN part[10:-4]
                    WHEN part LIKE '&#x%' THEN chr(('0' || part[3:-2])::INT)
                    WHEN part LIKE '&#%' THEN chr(part[3:-2]::INT)
                    WHEN part = '&lt;' THEN '<'
                    WHEN part = '&gt;' THEN '>'
                    WHEN part = '&quot;' THEN '"'
                    WHEN part = '&apos;' THEN ''''
                    WHEN part = '&amp;' THEN '&'
                    ELSE part END
               FOR part IN parts], ''), ''), place) AS content
    FROM pieces
    GROUP BY ALL
), per_event AS (
    SELECT server_name, file_name, file_offset, event_seq, map(list(path), list(content)) AS nodes
    FROM decoded
    GROUP BY ALL
)
SELECT *,
       regexp_extract(event_data, '^<event name="([^"]*)"', 1) AS event_name,
       nodes['action/client_hostname/value'] AS client_hostname,
       nodes['action/client_app_name/value'] AS client_app_name,
       nodes['action/username/value'] AS username,
       nodes['action/nt_username/value'] AS nt_username,
       nodes['action/session_nt_username/value'] AS session_nt_username,
       try_cast(regexp_extract(nodes['action/database_id/value'], '^[+-]?\d+$') AS INT) AS database_id,
       try_cast(regexp_extract(
           event_data, '^<[^>]* timestamp="([\d-]{10}T[\d:]{8}(?:\.\d{1,6})?)\d*Z"', 1
       ) AS TIMESTAMP) AS event_ts
FROM documents LEFT JOIN per_event USING (server_name, file_name, file_offset, event_seq)
