-- Per listing exchange, the ten tickers with the largest rounded change over 2008-2018.
WITH daily AS (
  SELECT ticker, date, close, volume
  FROM (
    SELECT ticker, date, close, volume,
           row_number() OVER (PARTITION BY ticker, date
                              ORDER BY received_at DESC, close DESC, volume DESC) AS rn
    FROM quotes
    WHERE close IS NOT NULL AND volume IS NOT NULL
  ) WHERE rn = 1
),
stats AS (
  SELECT ticker, arg_min(close, date) AS fc, arg_max(close, date) AS lc,
         min(close) AS min_price, max(close) AS max_price, avg(volume) AS avg_volume
  FROM daily WHERE date BETWEEN DATE '2008-01-01' AND DATE '2018-12-31' GROUP BY ticker
), v AS (
  SELECT ticker, CAST(round_even(CASE WHEN fc <> 0 THEN (lc / fc) * 100 - 100 END, 0) AS BIGINT) AS variation,
         min_price, max_price, avg_volume
  FROM stats
), r AS (
  SELECT l.exchange, v.*,
         row_number() OVER (PARTITION BY l.exchange ORDER BY v.variation DESC, v.ticker) AS rank
  FROM v JOIN listings l ON v.ticker = l.ticker
  WHERE v.variation IS NOT NULL AND l.exchange IS NOT NULL AND l.exchange <> 'N/A'
)
SELECT exchange, CAST(rank AS INTEGER) AS rank, ticker, variation, min_price, max_price, avg_volume
FROM r WHERE rank <= 10
