SELECT question, count(*) AS markets, list(condition_id ORDER BY condition_id) AS condition_ids
FROM markets WHERE question IS NOT NULL GROUP BY question HAVING count(*) > 1
