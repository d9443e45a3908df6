-- The raw events without their copies.
SELECT DISTINCT * FROM raw_events
