-- The current record of every (ticker, date): latest arrival, ties to larger close, then volume.
SELECT ticker, open, close, adj_close, low, high, volume, date, received_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, date
                               ORDER BY received_at DESC, close DESC, volume DESC,
                                        open DESC, adj_close DESC, low DESC, high DESC) AS rn
  FROM quotes WHERE close IS NOT NULL AND volume IS NOT NULL
) WHERE rn = 1
