-- Per month of 2008-2018 and tenth of the tickers by change over twelve months: mean past and next change.
WITH daily AS (
  SELECT ticker, date, close
  FROM (
    SELECT ticker, date, close,
           row_number() OVER (PARTITION BY ticker, date
                              ORDER BY received_at DESC, close DESC, volume DESC) AS rn
    FROM quotes
    WHERE close IS NOT NULL AND volume IS NOT NULL
  ) WHERE rn = 1 AND close > 0
),
months AS (
  SELECT ticker, date_trunc('month', date)::DATE AS month, arg_max(close, date) AS close FROM daily GROUP BY ALL
),
ranked AS (
  SELECT m.month, m.ticker, m.close / e.close * 100 - 100 AS past, n.close / m.close * 100 - 100 AS next
  FROM months m
  JOIN months e ON e.ticker = m.ticker AND e.month = (m.month - INTERVAL 12 MONTH)::DATE
  LEFT JOIN months n ON n.ticker = m.ticker AND n.month = (m.month + INTERVAL 1 MONTH)::DATE
  WHERE m.month BETWEEN DATE '2008-01-01' AND DATE '2018-12-01'
),
tenths AS (
  SELECT *, (1 + 10 * (row_number() OVER (PARTITION BY month ORDER BY past DESC, ticker) - 1)
                 // count(*) OVER (PARTITION BY month))::INTEGER AS decile
  FROM ranked
)
SELECT month, decile, count(*) AS n_tickers, count(next) AS n_next, avg(past) AS past_change, avg(next) AS next_change
FROM tenths GROUP BY ALL
