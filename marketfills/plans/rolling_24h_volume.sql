WITH hours AS (
  SELECT token_id, date_trunc('hour', block_time)::TIMESTAMP AS bucket, sum(usd_size) AS usd, count(*) AS n
  FROM trades WHERE block_time IS NOT NULL GROUP BY ALL
)
SELECT h.token_id, h.bucket, any_value(h.usd) AS volume_usd_1h, sum(e.usd) AS volume_usd_24h, sum(e.n) AS fills_24h
FROM hours h JOIN hours e ON h.token_id = e.token_id AND e.bucket BETWEEN h.bucket - INTERVAL 23 HOUR AND h.bucket
GROUP BY h.token_id, h.bucket
