WITH tagged AS (
    SELECT t.*, unnest(CASE WHEN len(list_distinct(m.tags)) > 0 THEN list_distinct(m.tags) ELSE [NULL] END) AS tag
    FROM trades t
    LEFT JOIN markets m USING (condition_id)
    WHERE t.block_time IS NOT NULL
)
SELECT
    tag,
    date_trunc('day', block_time) AS day,
    count(*) AS fills,
    sum(usd_size) AS volume_usd,
    count(DISTINCT condition_id) AS markets,
    len(list_distinct(flatten(list([maker, taker])))) AS traders
FROM tagged
GROUP BY ALL
