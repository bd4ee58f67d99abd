-- Per company and year: diff-form change from the earliest close over all its tickers (ties to
-- the smallest ticker) to the latest close (ties to the largest).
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
ty AS (
  SELECT ticker, CAST(year(date) AS INTEGER) AS year, count(*) AS n_days,
         sum(volume) AS sum_volume, sum(close) AS sum_close,
         min(date) AS first_date, arg_min(close, date) AS first_close,
         max(date) AS last_date, arg_max(close, date) AS last_close
  FROM daily WHERE TRUE GROUP BY ALL
), tyv AS (
  SELECT *, CASE WHEN first_close <> 0 THEN (last_close / first_close) * 100 - 100 END AS variation FROM ty
),
g AS (
  SELECT l.name AS company, t.year, min(t.first_date) AS first_date, max(t.last_date) AS last_date,
         arg_min(t.first_close, (t.first_date, t.ticker)) AS fc,
         arg_max(t.last_close, (t.last_date, t.ticker)) AS lc
  FROM tyv t JOIN listings l ON t.ticker = l.ticker GROUP BY l.name, t.year
)
SELECT company, year, first_date, last_date, CASE WHEN fc <> 0 THEN ((lc - fc) / fc) * 100 END AS variation
FROM g
