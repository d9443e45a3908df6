SELECT server_name, file_name, file_offset, event_seq, event_ts,
       date_trunc('second', event_ts)
           + to_milliseconds(((epoch_us(event_ts) % 1000000 * 3 + 5000) // 10000 * 10 + 1) // 3)
           AS legacy_ts,
       event_ts::DATE AS event_date, legacy_ts::DATE > event_date AS crosses_day
FROM shred_logins
WHERE event_ts IS NOT NULL
