WITH deals AS (
    SELECT DISTINCT symbol, date_string, seq, trade_size, trade_size * price AS value,
           coalesce(buy_broker, '(none)') AS buyer, coalesce(sell_broker, '(none)') AS seller
    FROM trades WHERE price > 0 AND trade_size > 0
)
SELECT symbol, date_string, broker,
       coalesce(sum(trade_size) FILTER (broker = buyer), 0)::BIGINT AS bought,
       coalesce(sum(trade_size) FILTER (broker = seller), 0)::BIGINT AS sold,
       coalesce(sum(trade_size) FILTER (buyer = seller), 0)::BIGINT AS crossed,
       bought - sold AS net_shares,
       coalesce(sum(value) FILTER (broker = buyer), 0) AS bought_value,
       coalesce(sum(value) FILTER (broker = seller), 0) AS sold_value
FROM (SELECT *, unnest(list_distinct([buyer, seller])) AS broker FROM deals)
GROUP BY symbol, date_string, broker
