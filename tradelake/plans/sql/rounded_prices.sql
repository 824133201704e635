-- Producer trades with price rounded to 2 decimals, half away from zero, on
-- the price's shortest decimal text (DuckDB prints a double that way).
SELECT
    id,
    symbol,
    CASE
        WHEN price IS NULL OR isnan(price) OR isinf(price) THEN price
        ELSE CAST(round(CAST(CAST(price AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)
    END AS price,
    broker,
    quantity,
    currency,
    exchange,
    timestamp
FROM producer_trades
