SELECT * EXCLUDE (spelling, reject_reason) FROM named_failures WHERE reject_reason IS NULL
