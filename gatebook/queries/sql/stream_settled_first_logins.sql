FROM stream_first_login_per_day f
WHERE event_date < (
    SELECT (max(event_ts) - INTERVAL 3 DAY)::DATE
    FROM clean_logins l
    WHERE l.server_name = f.server_name AND epoch(event_ts) <= epoch(now())
)
