-- Per sector and year of 2009-2018, the change under the per-ticker, day-weighted and pooled
-- methods side by side; unknown sectors kept.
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
  FROM daily WHERE date BETWEEN DATE '2009-01-01' AND DATE '2018-12-31' GROUP BY ALL
), tyv AS (
  SELECT *, CASE WHEN first_close <> 0 THEN (last_close / first_close) * 100 - 100 END AS variation FROM ty
),
j AS (SELECT t.*, l.sector FROM tyv t JOIN listings l ON t.ticker = l.ticker),
g AS (
  SELECT sector, year,
         CAST(round_even(avg(round_even(variation, 0)), 0) AS BIGINT) AS per_ticker,
         sum(round(variation) * n_days) / sum(CASE WHEN variation IS NOT NULL THEN n_days END) AS day_weighted,
         arg_min(first_close, (first_date, ticker)) AS fc, arg_max(last_close, (last_date, ticker)) AS lc
  FROM j GROUP BY sector, year
)
SELECT sector, year, per_ticker, day_weighted,
       CASE WHEN fc <> 0 THEN ((lc - fc) / fc) * 100 END AS pooled
FROM g
