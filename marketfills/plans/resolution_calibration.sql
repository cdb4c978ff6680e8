WITH last AS (
    SELECT token_id, price AS last_price
    FROM trades
    WHERE price BETWEEN 0 AND 1
    QUALIFY row_number() OVER (PARTITION BY token_id ORDER BY block_number DESC, log_index DESC, transaction_hash DESC) = 1
)
SELECT
    CAST(least(floor(last_price * 10), 9) AS INT) AS bucket,
    count(*) AS tokens,
    count(*) FILTER (WHERE winner) AS winners,
    avg(last_price) AS mean_price,
    avg(CAST(winner AS INT)) AS win_rate,
    avg((last_price - CAST(winner AS INT)) ** 2) AS brier
FROM last
JOIN tokens USING (token_id)
WHERE winner IS NOT NULL
GROUP BY bucket
