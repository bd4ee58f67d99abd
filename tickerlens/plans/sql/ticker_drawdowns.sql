-- Per ticker, the deepest fall from an earlier high over 2008-2018.
WITH daily AS (
  SELECT ticker, date, close, volume
  FROM (
    SELECT ticker, date, close, volume,
           row_number() OVER (PARTITION BY ticker, date
                              ORDER BY received_at DESC, close DESC, volume DESC) AS rn
    FROM quotes
    WHERE close IS NOT NULL AND volume IS NOT NULL
  ) WHERE rn = 1
), days AS (
  SELECT * FROM daily WHERE close > 0 AND date BETWEEN DATE '2008-01-01' AND DATE '2018-12-31'
), highs AS (
  SELECT *, max(close) OVER (PARTITION BY ticker ORDER BY date) AS peak FROM days
), falls AS (
  SELECT *, (peak - close) / peak * 100 AS fall FROM highs
), lows AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY fall DESC, date) AS rn FROM falls
)
SELECT l.ticker, (SELECT min(d.date) FROM days d WHERE d.ticker = l.ticker AND d.close = l.peak) AS peak_date,
       l.peak AS peak_close, l.date AS low_date, l.close AS low_close, l.fall
FROM lows l WHERE rn = 1
