-- Traded value by UTC day, broker and venue, with all subtotals of each currency.
SELECT
    currency,
    grouping(trade_date) = 0 AS by_date,
    grouping(broker) = 0 AS by_broker,
    grouping(exchange) = 0 AS by_exchange,
    trade_date,
    broker,
    exchange,
    sum(price * quantity) AS turnover,
    count(*) AS trades
FROM (
    SELECT *, CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS trade_date
    FROM warehouse_trades
    WHERE NOT isnan(price) AND NOT isnan(quantity)
)
GROUP BY currency, CUBE (trade_date, broker, exchange)
