-- The 149 features in vector order, with the class of events behind each order feature.
WITH statistics(part, family, aggregates, columns) AS (VALUES
    (1, 'book', ['first', 'last', 'max', 'min'],
        ['bid_price', 'ask_price', 'spread', 'mid_price', 'weighted_price']),
    (2, 'book', ['sum'], ['mid_price_diff2', 'weighted_price_diff2']),
    (3, 'book', ['mean', 'stddev'],
        ['mid_price_diff2', 'mid_price_logreturn',
         'weighted_price_diff2', 'weighted_price_logreturn']),
    (9, 'trades', ['mean', 'stddev', 'min', 'max'],
        ['quantity', 'price', 'price_diff2', 'logreturn']),
    (10, 'trades', ['sum'], ['price_diff2']),
    (11, 'trades', ['vol_weighted'], ['price', 'price_diff2', 'logreturn'])
), singles(part, family, name, label) AS (VALUES
    (4, 'book', 'book_maxbid', 'book_maxbid'),
    (5, 'book', 'book_minask', 'book_minask'),
    (8, 'trades', 'trades_count', 'trades_count(*)')
), flows(part, kinds, bands) AS (VALUES
    (6, ['None', 'New', 'Executed'], [0, 5, 10, 50]),
    (7, ['None', 'New', 'Cancelled', 'Executed'], [NULL])
), listed AS (
    SELECT [part, i, j] AS place, family, concat_ws('_', family, agg, col) AS name,
           family || '_' || CASE WHEN agg = 'vol_weighted' THEN 'vol-weighted-' || col
                                 WHEN agg IN ('first', 'last') THEN agg || '_value(' || col || ')'
                                 ELSE agg || '(' || col || ')' END AS label
    FROM statistics, unnest(aggregates) WITH ORDINALITY a(agg, i),
         unnest("columns") WITH ORDINALITY c(col, j)
    UNION ALL BY NAME
    SELECT [part] AS place, family, name, label FROM singles
    UNION ALL BY NAME
    SELECT [part, i, j, k, l] AS place, 'orders' AS family, measure, kind, way, band,
           replace(lower(concat_ws('_', 'orders', measure, kind, way)), 'none', 'all')
               || CASE WHEN band = 0 THEN '_touch' WHEN band > 0 THEN '_touch' || band ELSE '' END
               AS name,
           'orders_' || measure || '_of_' || kind || '-type_' || way || '-side'
               || CASE WHEN band = 0 THEN '_at-touch'
                       WHEN band > 0 THEN '_at-touch-' || band || '-ticks' ELSE '' END AS label
    FROM flows, unnest(kinds) WITH ORDINALITY t(kind, i),
         unnest(['None', 'Buy', 'Sell']) WITH ORDINALITY s(way, j),
         unnest(['Volume', 'Number']) WITH ORDINALITY m(measure, k),
         unnest(bands) WITH ORDINALITY b(band, l)
)
SELECT (row_number() OVER (ORDER BY place) - 1)::INT AS feature_idx, * EXCLUDE (place) FROM listed
