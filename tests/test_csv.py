"""Reading delivered CSV files: quoting, repeated headers and malformed rows.

The rows below are made up for the test.
"""

from tickerlens.schemas import PRICES
from tickerlens.sources.tables import read_prices_csv, read_stocks_csv

DIRTY_PRICES = """ticker,open,close,adj_close,low,high,volume,date
AAA,1,10.5,1,1,1,100,2016-01-04
ticker,open,close,adj_close,low,high,volume,date
AAA,1,11

BBB,1,abc,1,1,1,100,2016-01-04
BBB,1,12,1,1,1,100,2016-02-30
CCC,1,13,1,1,1,100,2016-01-05
"""

STOCKS = '''ticker,exchange,name,sector,industry
QQQ,NYSE,"THE ""Q"", LTD",N/A,N/A
RRR,NASDAQ,"A, B, C and D",TECH,SOFT
ticker,exchange,name,sector,industry
'''


def test_malformed_price_rows_are_dropped_whatever_is_selected(spark, tmp_path):
    path = tmp_path / "prices.csv"
    path.write_text(DIRTY_PRICES)
    df = read_prices_csv(spark, str(path))
    assert sorted((r.ticker, r.close) for r in df.collect()) == [("AAA", 10.5), ("CCC", 13.0)]
    assert sorted(r.ticker for r in df.select("ticker").collect()) == ["AAA", "CCC"]
    assert df.count() == 2
    assert len(PRICES.fields) == 8


def test_quoted_company_names(spark, tmp_path):
    path = tmp_path / "stocks.csv"
    path.write_text(STOCKS)
    rows = {r.ticker: (r.name, r.sector) for r in read_stocks_csv(spark, str(path)).collect()}
    assert rows == {"QQQ": ('THE "Q", LTD', "N/A"), "RRR": ("A, B, C and D", "TECH")}
