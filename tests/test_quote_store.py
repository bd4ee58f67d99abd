"""The quote store: merges in any order, repeats, late records and a compaction that was cut off.

All records and feed lines are made up for the test.
"""

import datetime as dt
import os
import random
import shutil

from tickerlens.plans import jobs
from tickerlens.schemas import FEED_LINES, QUOTES
from tickerlens.sources import quote_store as store


def made_up_records(seed, n=400):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        day = dt.date(2016, rng.randint(1, 4), rng.randint(1, 9))
        received = dt.datetime(2016, 5, rng.randint(1, 3))
        value = rng.choice([None, 1.0, 2.0])
        rows.append((rng.choice("AB"), value, rng.choice([1.0, 2.0]), value, 1.0, 1.0, rng.choice([1, 2]), day, received, rng.choice(["feed", "store"])))
    return rows


def expected(rows):
    def order(row):
        r = dict(zip(store.COLUMNS, row))
        return [(r[c] is not None, r[c]) if r[c] is not None else (False, 0) for c in store.ORDER]

    best = {}
    for row in rows:
        key = row[0], row[7]
        if key not in best or order(row) > order(best[key]):
            best[key] = row
    return sorted(best.values(), key=str)


def contents(spark, path):
    return sorted((tuple(r) for r in store.read_store(spark, path).collect()), key=str)


def files(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_merges_compaction_and_recovery(spark, scratch_dir):
    path, rows = os.path.join(scratch_dir, "store"), made_up_records(1)
    for part in (rows[200:], rows[:200]):
        store.merge_records(spark.createDataFrame(part, store.SCHEMA), path)
    assert contents(spark, path) == expected(rows)

    before = files(path)
    store.merge_records(spark.createDataFrame(rows, store.SCHEMA), path)
    assert files(path) == before

    late = ("A", 1.0, 9.0, 1.0, 1.0, 1.0, 1, dt.date(2016, 1, 5), dt.datetime(2016, 6, 1), "feed")
    store.merge_records(spark.createDataFrame([late], store.SCHEMA), path)
    assert before < files(path) and len(files(path)) == len(before) + 1

    assert store.compact(spark, path, most_files=1) and not store.compact(spark, path, most_files=1)
    assert contents(spark, path) == expected([*rows, late])

    # As if the job had stopped after removing a month that it was about to replace.
    spark.createDataFrame([(201601,)], "month int").write.mode("overwrite").parquet(path + "_pending")
    shutil.move(os.path.join(path, "month=201601"), os.path.join(scratch_dir, "lost"))
    assert contents(spark, path) == expected([*rows, late])


def test_feed_merges_into_store(spark, scratch_dir):
    early, late = dt.datetime(2016, 1, 5), dt.datetime(2016, 1, 9)
    quotes = [("A", 1.0, 10.0, 1.0, 1.0, 1.0, 5, dt.date(2016, 1, 4), early), ("B", 1.0, None, 1.0, 1.0, 1.0, 5, dt.date(2016, 1, 4), early)]
    lines = [
        ("quotes_1.csv", 1, "ticker,open,close,adj_close,low,high,volume,date", late),
        ("quotes_1.csv", 2, "A,1,11,1,1,1,7,2016-01-04\r", late),
        ("quotes_1.csv", 3, "A,1,x,1,1,1,7,2016-01-05", late),
        ("quotes_0.csv", 1, "A,1,10,1,1,1,5,2016-01-04", early),
        ("combined_1.csv", 1, "C,1,3,1,1,1,7,2016-01-05", early),
        ("combined_1.csv", 2, "C,NYSE,Cee,TECH,SOFTWARE", early),
        ("other_1.csv", 1, "D,1,3,1,1,1,7,2016-01-05", early),
    ]
    for _ in range(2):
        merged = jobs.merge_feed_into_store(spark.createDataFrame(lines, FEED_LINES), spark.createDataFrame(quotes, QUOTES), os.path.join(scratch_dir, "s"))
        assert sorted((r.ticker, str(r.date), r.close, r.source) for r in merged.collect()) == [("A", "2016-01-04", 11.0, "feed"), ("C", "2016-01-05", 3.0, "feed")]
        assert [(r.file, r.line_no) for r in spark.table("merge_quarantine").collect()] == [("quotes_1.csv", 3)]
