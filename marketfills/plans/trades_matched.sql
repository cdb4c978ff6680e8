SELECT * FROM trades WHERE token_id IN (SELECT token_id FROM tokens)
