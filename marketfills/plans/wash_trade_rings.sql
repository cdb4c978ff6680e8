WITH flows AS (
    SELECT
        token_id, least(maker, taker) AS address_a, greatest(maker, taker) AS address_b, shares, usd_size,
        CASE maker_side WHEN 'BUY' THEN maker ELSE taker END AS buyer
    FROM trades
    WHERE maker <> taker
)
SELECT
    token_id, address_a, address_b,
    count(*) AS trades,
    count(*) FILTER (WHERE buyer = address_a AND shares > 0) AS a_buys,
    count(*) FILTER (WHERE buyer = address_b AND shares > 0) AS b_buys,
    sum(shares) AS gross_shares,
    sum(CASE WHEN buyer = address_a THEN shares ELSE -shares END) AS net_shares,
    sum(usd_size) AS gross_usd
FROM flows
GROUP BY token_id, address_a, address_b
HAVING count(*) >= 3 AND a_buys > 0 AND b_buys > 0 AND abs(net_shares) <= 0.1 * gross_shares
