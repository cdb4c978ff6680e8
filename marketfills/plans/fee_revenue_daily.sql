SELECT date_trunc('day', block_time)::TIMESTAMP AS day, exchange_name, sum(fee) AS fee_usd, count(*) AS fills,
       count(*) FILTER (fee > 0) AS fee_fills, sum(usd_size) AS volume_usd
FROM trades WHERE block_time IS NOT NULL GROUP BY ALL
