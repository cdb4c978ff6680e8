SELECT token_id, date_trunc('day', block_time)::TIMESTAMP AS day, count(*) AS fills, sum(usd_size) AS volume_usd, sum(shares) AS volume_shares,
       sum(usd_size) FILTER (price IS NOT NULL) / sum(shares) FILTER (price IS NOT NULL) AS vwap,
       first(price ORDER BY block_number, log_index, transaction_hash) FILTER (price IS NOT NULL) AS first_price,
       last(price ORDER BY block_number, log_index, transaction_hash) FILTER (price IS NOT NULL) AS last_price
FROM trades WHERE block_time IS NOT NULL GROUP BY ALL
