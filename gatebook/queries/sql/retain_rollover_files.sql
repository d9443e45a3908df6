SELECT server_name, feed, file_name,
       (row_number() OVER (PARTITION BY server_name, feed ORDER BY file_name DESC))::INT
           AS file_rank,
       file_rank <= if(feed = 'logins', 3, 5) AS kept, count(*) AS n_events
FROM rollover_events
GROUP BY server_name, feed, file_name
