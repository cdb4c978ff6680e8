SELECT token_id, count(*) AS fills, sum(usd_size) AS volume_usd
FROM trades WHERE token_id NOT IN (SELECT token_id FROM tokens) GROUP BY token_id ORDER BY fills DESC, token_id LIMIT 20
