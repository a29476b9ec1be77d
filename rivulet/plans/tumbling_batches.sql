-- End of the epoch-aligned 1-second interval holding each receive time.
SELECT seq, make_timestamp((epoch_us(recv_ts) // 1000000 + 1) * 1000000) AS batch_time
FROM socket_lines
