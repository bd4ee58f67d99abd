-- Top ten tickers of 2008-2018 on closes cut to whole numbers, diff-form change, unrounded.
WITH whole AS (SELECT * REPLACE (trunc(close) AS close) FROM quotes),
daily AS (
  SELECT ticker, date, close, volume
  FROM (
    SELECT ticker, date, close, volume,
           row_number() OVER (PARTITION BY ticker, date
                              ORDER BY received_at DESC, close DESC, volume DESC) AS rn
    FROM whole
    WHERE close IS NOT NULL AND volume IS NOT NULL
  ) WHERE rn = 1
),
period AS (SELECT * FROM daily WHERE date BETWEEN DATE '2008-01-01' AND DATE '2018-12-31'),
stats AS (
  SELECT ticker, arg_min(close, date) AS fc, arg_max(close, date) AS lc,
         min(close) AS min_price, max(close) AS max_price, avg(volume) AS avg_volume
  FROM period GROUP BY ticker
)
SELECT ticker, CASE WHEN fc <> 0 THEN ((lc - fc) / fc) * 100 END AS variation,
       min_price, max_price, avg_volume
FROM stats ORDER BY variation DESC NULLS LAST, ticker LIMIT 10
