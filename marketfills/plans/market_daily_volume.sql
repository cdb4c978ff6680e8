WITH people AS (
  SELECT condition_id, date_trunc('day', block_time)::TIMESTAMP AS day, count(DISTINCT address) AS traders
  FROM legs WHERE block_time IS NOT NULL GROUP BY ALL
), volumes AS (
  SELECT condition_id, date_trunc('day', block_time)::TIMESTAMP AS day, count(*) AS fills, sum(usd_size) AS volume_usd, sum(shares) AS volume_shares
  FROM trades WHERE block_time IS NOT NULL GROUP BY ALL
)
SELECT v.condition_id, v.day, fills, volume_usd, volume_shares, traders
FROM volumes v JOIN people p ON v.day = p.day AND v.condition_id IS NOT DISTINCT FROM p.condition_id
