SELECT transaction_hash, log_index, maker AS address, token_id, block_time, usd_size, shares FROM trades WHERE maker = taker
