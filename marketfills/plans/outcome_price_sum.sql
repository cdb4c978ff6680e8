WITH closes AS (
    SELECT token_id, date_trunc('hour', block_time) AS bucket, price AS close
    FROM trades
    WHERE block_time IS NOT NULL AND price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY token_id, bucket ORDER BY block_number DESC, log_index DESC, transaction_hash DESC) = 1
), outcomes AS (
    SELECT
        token_id, condition_id,
        row_number() OVER (PARTITION BY condition_id ORDER BY outcome_index NULLS LAST, token_id) AS slot
    FROM tokens
    WHERE condition_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY condition_id) = 2
)
SELECT a.condition_id, x.bucket, x.close AS price_0, y.close AS price_1, x.close + y.close AS price_sum
FROM outcomes a
JOIN outcomes b ON a.condition_id = b.condition_id AND a.slot = 1 AND b.slot = 2
JOIN closes x ON x.token_id = a.token_id
JOIN closes y ON y.token_id = b.token_id AND y.bucket = x.bucket
