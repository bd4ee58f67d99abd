-- The current record of every (ticker, date) and the number of versions delivered for it.
SELECT ticker, open, close, adj_close, low, high, volume, date, received_at, n_versions
FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, date
                               ORDER BY received_at DESC, close DESC, volume DESC,
                                        open DESC, adj_close DESC, low DESC, high DESC) AS rn,
         count(*) OVER (PARTITION BY ticker, date) AS n_versions
  FROM quotes WHERE close IS NOT NULL AND volume IS NOT NULL
) WHERE rn = 1
