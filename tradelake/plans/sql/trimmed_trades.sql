-- Producer trades with leading and trailing U+0020 spaces removed from every
-- string column; other white space stays.
SELECT
    id,
    trim(symbol, ' ') AS symbol,
    price,
    trim(broker, ' ') AS broker,
    quantity,
    trim(currency, ' ') AS currency,
    trim(exchange, ' ') AS exchange,
    timestamp
FROM producer_trades
