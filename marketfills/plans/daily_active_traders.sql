SELECT date_trunc('day', block_time)::TIMESTAMP AS day, count(DISTINCT address) AS traders,
       count(DISTINCT address) FILTER (role = 'maker') AS makers, count(DISTINCT address) FILTER (role = 'taker') AS takers
FROM legs WHERE block_time IS NOT NULL GROUP BY ALL
