-- Refined trades in the warehouse trade schema: the eight trade columns, key dropped.
SELECT id, symbol, price, broker, quantity, currency, exchange, timestamp
FROM refined_trades
