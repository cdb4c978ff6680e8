WITH closes AS (
    SELECT token_id, date_trunc('hour', block_time) AS bucket, price AS close
    FROM trades
    WHERE block_time IS NOT NULL AND price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY token_id, bucket ORDER BY block_number DESC, log_index DESC, transaction_hash DESC) = 1
), steps AS (
    SELECT
        token_id, date_trunc('day', bucket) AS day, close,
        lag(close) OVER (PARTITION BY token_id, date_trunc('day', bucket) ORDER BY bucket) AS before
    FROM closes
), returns AS (
    SELECT token_id, day, CASE WHEN before > 0 AND close > 0 THEN ln(close / before) END AS ret
    FROM steps
)
SELECT
    token_id, CAST(day AS TIMESTAMP) AS day,
    count(*) AS closes,
    count(ret) AS returns,
    CASE WHEN count(ret) >= 2 THEN stddev_samp(ret) END AS volatility
FROM returns
GROUP BY token_id, day
