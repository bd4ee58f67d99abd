-- Per known sector and year of 2008-2018, each ticker counting once, rounded half to even.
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
  FROM daily WHERE date BETWEEN DATE '2008-01-01' AND DATE '2018-12-31' GROUP BY ALL
), tyv AS (
  SELECT *, CASE WHEN first_close <> 0 THEN (last_close / first_close) * 100 - 100 END AS variation FROM ty
),
j AS (SELECT t.*, l.sector FROM tyv t JOIN listings l ON t.ticker = l.ticker
      WHERE l.sector IS NOT NULL AND l.sector <> 'N/A')
SELECT sector, year,
       CAST(round_even(avg(round_even(sum_volume / n_days, 0)), 0) AS BIGINT) AS avg_volume,
       CAST(round_even(avg(round_even(variation, 0)), 0) AS BIGINT) AS variation,
       CAST(round_even(avg(sum_close / n_days), 0) AS BIGINT) AS avg_close
FROM j GROUP BY sector, year ORDER BY sector, year
