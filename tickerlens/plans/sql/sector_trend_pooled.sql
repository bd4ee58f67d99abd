-- Per sector and year from 2009 on, a sector as one price series; unknown sectors kept.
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
rows AS (
  SELECT d.ticker, d.date, d.close, d.volume, l.sector, CAST(year(d.date) AS INTEGER) AS year
  FROM daily d JOIN listings l ON d.ticker = l.ticker WHERE d.date >= DATE '2009-01-01'
), g AS (
  SELECT sector, year, avg(volume) AS avg_volume, avg(close) AS avg_close,
         arg_min(close, (date, ticker)) AS fc, arg_max(close, (date, ticker)) AS lc
  FROM rows GROUP BY sector, year
)
SELECT sector, year, avg_volume, CASE WHEN fc <> 0 THEN ((lc - fc) / fc) * 100 END AS variation, avg_close
FROM g ORDER BY sector NULLS FIRST, year
