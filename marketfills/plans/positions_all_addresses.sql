SELECT address, token_id, sum(signed_shares) AS net_shares, sum(signed_usd) AS net_usd, count(*) AS legs FROM legs GROUP BY ALL
