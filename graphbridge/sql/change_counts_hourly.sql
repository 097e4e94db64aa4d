WITH firsts AS (SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY received_at, tx_id DESC NULLS LAST, committed_at DESC NULLS LAST, op DESC NULLS LAST, kind DESC NULLS LAST, label DESC NULLS LAST, node_id DESC NULLS LAST, rel_id DESC NULLS LAST, start_id DESC NULLS LAST, end_id DESC NULLS LAST, props DESC NULLS LAST) AS k,
  count(*) OVER (PARTITION BY change_id) AS deliveries FROM graph_changes),
log AS (SELECT change_id, tx_id, committed_at, op, kind, label, received_at AS first_received_at, deliveries FROM firsts WHERE k = 1)
SELECT to_timestamp(CAST(floor(epoch_us(committed_at) / 3600000000) AS BIGINT) * 3600) AS window_start, label, op, count(*) AS n
FROM log WHERE epoch_us(first_received_at) - epoch_us(committed_at) <= 3600000000
GROUP BY 1, 2, 3
