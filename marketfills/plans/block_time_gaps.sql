SELECT block_number, count(*) AS fills FROM trades WHERE block_number NOT IN (SELECT block_number FROM block_times) GROUP BY block_number
