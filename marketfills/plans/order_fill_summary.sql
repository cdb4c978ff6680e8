SELECT order_hash, count(*) AS fills, count(DISTINCT maker) AS makers, sum(shares) AS volume_shares, sum(usd_size) AS volume_usd,
       min(block_number) AS first_block, max(block_number) AS last_block
FROM trades GROUP BY order_hash
