-- Groups of two or more companies with the same complete trend over the last three years present.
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
last_year AS (
  SELECT CAST(max(year(date)) AS INTEGER) AS y FROM quotes
  WHERE close IS NOT NULL AND volume IS NOT NULL AND epoch(CAST(date AS TIMESTAMP)) <= epoch(received_at)
),
ty AS (
  SELECT ticker, CAST(year(date) AS INTEGER) AS year,
         arg_min(close, date) AS first_close, arg_max(close, date) AS last_close
  FROM daily, last_year WHERE year(date) BETWEEN last_year.y - 2 AND last_year.y GROUP BY ALL
), tyv AS (
  SELECT *, CASE WHEN first_close <> 0 THEN (last_close / first_close) * 100 - 100 END AS variation FROM ty
), cy AS (
  SELECT l.name AS company, t.year,
         CAST(round_even(avg(round_even(t.variation, 0)), 0) AS BIGINT) AS variation
  FROM tyv t JOIN listings l ON t.ticker = l.ticker
  WHERE t.variation IS NOT NULL
  GROUP BY l.name, t.year
), trends AS (
  SELECT company, list(variation ORDER BY year) AS trend FROM cy GROUP BY company HAVING count(*) = 3
)
SELECT trend, list(company ORDER BY company) AS companies
FROM trends GROUP BY trend HAVING count(*) >= 2
