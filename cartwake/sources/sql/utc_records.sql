-- The ad log with its arrival times as UTC wall-clock values.
SELECT * REPLACE (make_timestamp(epoch_us(arrived_at)) AS arrived_at) FROM ads_log
