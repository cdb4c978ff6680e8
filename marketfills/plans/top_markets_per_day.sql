WITH sums AS (
  SELECT date_trunc('day', block_time)::TIMESTAMP AS day, condition_id, sum(usd_size) AS volume_usd, count(*) AS fills
  FROM trades WHERE block_time IS NOT NULL AND condition_id IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY volume_usd DESC, condition_id) AS rank FROM sums
)
SELECT day, rank, condition_id, question, volume_usd, fills FROM ranked LEFT JOIN markets USING (condition_id) WHERE rank <= 5
