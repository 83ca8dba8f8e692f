WITH totals AS (
    SELECT symbol, date_string, venue, order_type, way AS side, count(*) AS number,
           sum(abs(book_change))::BIGINT AS volume
    FROM order_events e,
         unnest(['All', 'New', 'Executed', 'Cancelled']) kinds(order_type),
         unnest(['All', 'Buy', 'Sell']) ways(way)
    WHERE price > 0 AND venue IS NOT NULL AND (way = 'All' OR way = e.side)
      AND CASE order_type WHEN 'New' THEN reason IN ('New Order', 'Changed')
                          WHEN 'Executed' THEN reason IN ('Filled', 'Partial Fill')
                          WHEN 'Cancelled' THEN reason = 'Cancelled' ELSE true END
    GROUP BY ALL
)
SELECT *, volume / nullif(sum(volume) OVER (PARTITION BY symbol, date_string, order_type, side), 0)
          AS volume_share
FROM totals
