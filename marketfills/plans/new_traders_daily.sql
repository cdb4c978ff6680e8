WITH firsts AS (
  SELECT address, date_trunc('day', min(block_time))::TIMESTAMP AS first_day FROM legs WHERE block_time IS NOT NULL GROUP BY address
), days AS (
  SELECT DISTINCT date_trunc('day', block_time)::TIMESTAMP AS day FROM legs WHERE block_time IS NOT NULL
)
SELECT day, count(*) FILTER (first_day = day) AS new_traders, count(*) AS cumulative_traders
FROM days JOIN firsts ON first_day <= day GROUP BY day
