-- Per sector and year of 2008-2018 over daily rows; ticker-year changes rounded half up and
-- attached to each daily row; unknown sectors kept.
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
rows AS (
  SELECT d.volume, d.close, l.sector, CAST(year(d.date) AS INTEGER) AS year, round(t.variation) AS change
  FROM daily d JOIN listings l ON d.ticker = l.ticker
  JOIN tyv t ON d.ticker = t.ticker AND CAST(year(d.date) AS INTEGER) = t.year
  WHERE d.date BETWEEN DATE '2008-01-01' AND DATE '2018-12-31'
)
SELECT sector, year, avg(volume) AS avg_volume, avg(change) AS variation, avg(close) AS avg_close
FROM rows GROUP BY sector, year ORDER BY sector NULLS FIRST, year
