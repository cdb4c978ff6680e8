SELECT transaction_hash, log_index, token_id, price, shares, usd_size, CASE WHEN price IS NULL THEN 'zero_shares' ELSE 'out_of_range' END AS reason
FROM trades WHERE price IS NULL OR price NOT BETWEEN 0 AND 1
