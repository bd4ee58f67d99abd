"""Silent tickers, with the records of a table arriving in several orders."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.test_streaming import deliveries, move_in
from tickerlens.sources.tables import read_quotes
from tickerlens.streaming import quotes as squotes
from tickerlens.streaming import silences as watch


def expected_silences(records):
    days = {}
    for ticker, close, day in records:
        if close is not None and day not in (dt.date(1900, 1, 1), dt.date(2099, 12, 31)):
            days.setdefault(ticker, set()).add(day)
    newest = max(d for own in days.values() for d in own)
    out = set()
    for ticker, own in days.items():
        own = sorted(own)
        out |= {(ticker, a, b, (b - a).days - 1) for a, b in zip(own, own[1:]) if (b - a).days > 10}
        if (newest - own[-1]).days >= 10:
            out.add((ticker, own[-1], None, (newest - own[-1]).days))
    return out


def test_silences_over_batches_and_a_restart(spark, scratch_dir):
    quotes = read_quotes(spark, data_dir("odd"))
    staged = deliveries(quotes, F.rand(3), 5, os.path.join(scratch_dir, "staged"))
    landing, state, report, checkpoint = (os.path.join(scratch_dir, name) for name in ("landing", "state", "report", "checkpoint"))

    def run():
        watch.start_silence_watch(squotes.quote_stream(spark, landing, 1), state, report, checkpoint).awaitTermination()
        found = [tuple(r) for r in spark.read.parquet(report).collect()]
        assert len(set(found)) == len(found)
        return set(found)

    def seen():
        return expected_silences([tuple(r) for r in spark.read.parquet(landing).select("ticker", "close", "date").collect()])

    move_in(staged[:2], landing)
    assert run() == seen()
    move_in(staged[2:], landing)
    assert run() == seen() and run() == seen()
    assert {tuple(r) for r in watch.read_silences(spark, state).collect()} == expected_silences([tuple(r) for r in quotes.select("ticker", "close", "date").collect()])
