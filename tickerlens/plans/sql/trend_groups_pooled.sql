-- Groups of companies with equal complete two-decimal pooled trends over 2016-2018, singles kept.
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
g AS (
  SELECT l.name AS company, t.year,
         arg_min(t.first_close, (t.first_date, t.ticker)) AS fc,
         arg_max(t.last_close, (t.last_date, t.ticker)) AS lc
  FROM tyv t JOIN listings l ON t.ticker = l.ticker GROUP BY l.name, t.year
), cy AS (
  SELECT company, year, round(CASE WHEN fc <> 0 THEN ((lc - fc) / fc) * 100 END, 2) AS variation FROM g
), trends AS (
  SELECT company, list(variation ORDER BY year) AS trend FROM cy
  WHERE variation IS NOT NULL GROUP BY company HAVING count(*) = 3
)
SELECT trend, list(company ORDER BY company) AS companies FROM trends GROUP BY trend
