-- Per company, the years of 2016-2018 with a value and the values, in year order.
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
  FROM daily WHERE date BETWEEN DATE '2016-01-01' AND DATE '2018-12-31' GROUP BY ALL
), tyv AS (
  SELECT *, CASE WHEN first_close <> 0 THEN (last_close / first_close) * 100 - 100 END AS variation FROM ty
),
cy AS (
  SELECT l.name AS company, t.year, count(*) AS n_tickers,
         CAST(round_even(avg(round_even(t.variation, 0)), 0) AS BIGINT) AS variation
  FROM tyv t JOIN listings l ON t.ticker = l.ticker
  WHERE t.variation IS NOT NULL
  GROUP BY l.name, t.year
)
SELECT company, list(year ORDER BY year) AS years, list(variation ORDER BY year) AS trend
FROM cy GROUP BY company
