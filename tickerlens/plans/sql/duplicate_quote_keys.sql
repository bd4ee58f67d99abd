-- Every (ticker, date) delivered more than once, with versions, distinct closes and arrivals.
SELECT ticker, date, count(*) AS n_rows, count(DISTINCT close) AS n_closes,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM quotes GROUP BY ticker, date HAVING count(*) >= 2
