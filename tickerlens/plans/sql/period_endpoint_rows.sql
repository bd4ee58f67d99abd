-- Raw records on each ticker's first or last day of 2008-2018, ties and repeats kept.
WITH rows AS (
  SELECT ticker, date, close, volume, received_at FROM quotes
  WHERE close IS NOT NULL AND date BETWEEN DATE '2008-01-01' AND DATE '2018-12-31'
), b AS (SELECT ticker, min(date) AS fd, max(date) AS ld FROM rows GROUP BY ticker)
SELECT r.ticker, r.date, r.close, r.volume, r.received_at, 'first' AS endpoint
FROM rows r JOIN b ON r.ticker = b.ticker AND r.date = b.fd
UNION ALL
SELECT r.ticker, r.date, r.close, r.volume, r.received_at, 'last' AS endpoint
FROM rows r JOIN b ON r.ticker = b.ticker AND r.date = b.ld
