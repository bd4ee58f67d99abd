-- Per ticker, the first and last day of 2008-2018 and the close on each.
WITH daily AS (
  SELECT ticker, date, close, volume
  FROM (
    SELECT ticker, date, close, volume,
           row_number() OVER (PARTITION BY ticker, date
                              ORDER BY received_at DESC, close DESC, volume DESC) AS rn
    FROM quotes
    WHERE close IS NOT NULL AND volume IS NOT NULL
  ) WHERE rn = 1
)
SELECT ticker, min(date) AS first_date, arg_min(close, date) AS first_close,
       max(date) AS last_date, arg_max(close, date) AS last_close
FROM daily WHERE date BETWEEN DATE '2008-01-01' AND DATE '2018-12-31' GROUP BY ticker
