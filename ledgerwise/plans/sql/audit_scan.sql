-- The run log with each step's duration in seconds.
SELECT *, CAST(epoch_us(end_stage) - epoch_us(start_stage) AS DOUBLE) / 1000000.0 AS duration_seconds
FROM load_log
