-- Lasting price jumps of 2008-2018 by a factor of 2, 3 or 1.5, and the year's change with and without them.
WITH daily AS (
  SELECT ticker, date, close
  FROM (
    SELECT ticker, date, close,
           row_number() OVER (PARTITION BY ticker, date
                              ORDER BY received_at DESC, close DESC, volume DESC) AS rn
    FROM quotes
    WHERE close IS NOT NULL AND volume IS NOT NULL
  ) WHERE rn = 1 AND close > 0 AND date BETWEEN DATE '2008-01-01' AND DATE '2018-12-31'
),
around AS (
  SELECT *, lag(close) OVER w AS previous,
         count(*) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS n_before,
         count(*) OVER (w ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS n_after,
         median(close) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS before,
         median(close) OVER (w ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS after
  FROM daily WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
splits AS (
  SELECT ticker, date, factor
  FROM around, (VALUES (2.0::DOUBLE), (3.0::DOUBLE), (1.5::DOUBLE)) f(factor)
  WHERE n_before = 5 AND n_after = 5
    AND previous / close BETWEEN 0.95 * factor AND 1.05 * factor
    AND before / after BETWEEN 0.9 * factor AND 1.1 * factor
),
years AS (
  SELECT ticker, year(date) AS year, min(date) AS first_date, arg_min(close, date) AS fc, arg_max(close, date) AS lc
  FROM daily GROUP BY ALL
),
adjusted AS (
  SELECT y.*, coalesce(product(s.factor), 1) AS f
  FROM years y LEFT JOIN splits s ON s.ticker = y.ticker AND year(s.date) = y.year AND s.date > y.first_date
  GROUP BY ALL
)
SELECT s.ticker, s.date, s.factor,
       round_even(lc / fc * 100 - 100, 0)::BIGINT AS variation,
       round_even(lc * f / fc * 100 - 100, 0)::BIGINT AS adjusted_variation
FROM splits s JOIN adjusted a ON a.ticker = s.ticker AND a.year = year(s.date)
