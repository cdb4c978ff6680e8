SELECT token_id, date_trunc('hour', block_time)::TIMESTAMP AS bucket,
       first(price ORDER BY block_number, log_index, transaction_hash) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY block_number, log_index, transaction_hash) AS close, sum(shares) AS volume_shares, sum(usd_size) AS volume_usd
FROM trades WHERE price IS NOT NULL GROUP BY ALL
