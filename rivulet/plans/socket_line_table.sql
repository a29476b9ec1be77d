-- The landed socket line table.
SELECT seq, recv_ts, line FROM socket_lines
