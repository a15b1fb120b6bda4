SELECT * FROM ($parsed_clicks) WHERE abs(epoch_us(arrived_at) - epoch_us(ts)) <= 86400000000
