SELECT * EXCLUDE (is_pooled, spelling, reject_reason)
FROM named_logins
WHERE NOT is_pooled AND reject_reason IS NULL
