-- Each sector's yearly change of 2008-2018 as first published (records received before February of
-- the following year) and as it is today.
WITH versions AS (
  SELECT 'current' AS version, * FROM quotes
  UNION ALL
  SELECT 'published', * FROM quotes WHERE epoch(received_at) < epoch(CAST(make_date(year(date) + 1, 2, 1) AS TIMESTAMP))
), ranked AS (
  SELECT version, ticker, date, close,
         row_number() OVER (PARTITION BY version, ticker, date ORDER BY received_at DESC, close DESC, volume DESC) AS rn
  FROM versions
  WHERE close IS NOT NULL AND volume IS NOT NULL AND date BETWEEN DATE '2008-01-01' AND DATE '2018-12-31'
), yearly AS (
  SELECT version, ticker, CAST(year(date) AS INTEGER) AS year, arg_min(close, date) AS first_close, arg_max(close, date) AS last_close
  FROM ranked WHERE rn = 1 GROUP BY ALL
), changes AS (
  SELECT y.version, l.sector, y.year,
         CASE WHEN first_close <> 0 THEN round_even((last_close / first_close) * 100 - 100, 0) END AS change
  FROM yearly y JOIN listings l ON l.ticker = y.ticker WHERE l.sector <> 'N/A'
)
SELECT sector, year,
       CAST(round_even(avg(change) FILTER (version = 'published'), 0) AS BIGINT) AS published,
       CAST(round_even(avg(change) FILTER (version = 'current'), 0) AS BIGINT) AS current
FROM changes GROUP BY sector, year
