-- Each company with a later neighbour within L1 distance 1 over 2016-2018: anchor, its trend,
-- and the anchor followed by its later neighbours.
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
),
trends AS (
  SELECT company, [v2016, v2017, v2018] AS trend FROM (
    SELECT company,
           max(CASE WHEN year = 2016 THEN variation END) AS v2016,
           max(CASE WHEN year = 2017 THEN variation END) AS v2017,
           max(CASE WHEN year = 2018 THEN variation END) AS v2018
    FROM cy GROUP BY company
  ) WHERE v2016 IS NOT NULL AND v2017 IS NOT NULL AND v2018 IS NOT NULL
),
pairs AS (
  SELECT a.company AS company_a, b.company AS company_b
  FROM trends a JOIN trends b ON a.company < b.company
  WHERE abs(a.trend[1] - b.trend[1]) + abs(a.trend[2] - b.trend[2]) + abs(a.trend[3] - b.trend[3]) <= 1
)
SELECT p.company_a AS anchor, t.trend, list_concat([p.company_a], list(p.company_b ORDER BY p.company_b)) AS companies
FROM pairs p JOIN trends t ON p.company_a = t.company
GROUP BY p.company_a, t.trend
