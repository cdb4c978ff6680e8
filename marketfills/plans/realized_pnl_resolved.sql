WITH resolved AS (SELECT condition_id FROM tokens GROUP BY condition_id HAVING bool_or(winner))
SELECT l.address, t.condition_id, sum(l.signed_usd) AS net_usd, sum(CASE WHEN t.winner THEN l.signed_shares ELSE 0 END) AS payout,
       sum(l.signed_usd + CASE WHEN t.winner THEN l.signed_shares ELSE 0 END) AS pnl
FROM legs l JOIN tokens t USING (token_id) JOIN resolved r ON r.condition_id = t.condition_id
GROUP BY ALL
