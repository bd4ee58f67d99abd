-- Each daily row of 2008-2018 of a listed ticker with its half-up rounded ticker-year change.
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
)
SELECT d.ticker, d.date, CAST(year(d.date) AS INTEGER) AS year, d.close, d.volume,
       CAST(round(t.variation) AS BIGINT) AS year_variation
FROM daily d JOIN tyv t ON d.ticker = t.ticker AND CAST(year(d.date) AS INTEGER) = t.year
WHERE d.ticker IN (SELECT ticker FROM listings)
  AND d.date BETWEEN DATE '2008-01-01' AND DATE '2018-12-31'
