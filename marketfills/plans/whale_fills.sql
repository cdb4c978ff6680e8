SELECT transaction_hash, log_index, block_time, token_id, question, outcome, maker, taker, maker_side, shares, usd_size, price
FROM trades WHERE usd_size >= 10000
