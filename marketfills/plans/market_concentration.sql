WITH shares AS (
  SELECT condition_id, address, sum(usd_size) AS usd FROM legs WHERE condition_id IS NOT NULL GROUP BY ALL
), totals AS (
  SELECT condition_id, sum(usd) AS total FROM shares GROUP BY ALL HAVING sum(usd) > 0
)
SELECT condition_id, any_value(total) / 2 AS volume_usd, count(*) AS traders, max(usd / total) AS top_share, sum((usd / total) ** 2) AS hhi
FROM shares JOIN totals USING (condition_id) GROUP BY condition_id
