"""Ranked search, compared with scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from tests.llm.rows import DOCUMENTS, SMALL, document_rows, prose
from tickerlens.llm.ball_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall((text or "").translate(SMALL))


def plain_ranking(rows, items, k):
    counts = [(row[0], Counter(terms_of(row[1]))) for row in rows]
    counts = [(i, c, sum(c.values())) for i, c in counts if c]
    n_docs, n_terms = len(counts), sum(n for *_, n in counts)
    df = Counter(t for _, c, _ in counts for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in df.items()}
    out = []
    for item, text in items:
        scores = []
        for doc, c, n in counts:
            m = 10 + 90 * n * n_docs // n_terms
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms_of(text)) if t in c)
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.mark.parametrize("terms_at_once", [8192, 60])
def test_ranking_equals_scoring_everything(spark, terms_at_once):
    rng = random.Random(8)
    rows = document_rows(3)
    rows += [(1000 + i, prose(rng, rng.randint(1, 60), 300), None, None, 0, None, None, None, None) for i in range(700)]
    items = [(i, prose(rng, 25, 300)) for i in range(12)]
    items += [(20, rows[5][1]), (21, None), (22, "?!"), (23, "nowhere-seen"), (24, "É 漢字, ONE"), (25, "w1 w1 W1")]
    frame = spark.createDataFrame(rows, DOCUMENTS).repartition(3)
    found = best_documents(frame, spark.createDataFrame(items, "item_id long, text string"), 10, terms_at_once=terms_at_once)
    assert sorted(map(tuple, found.collect())) == sorted(plain_ranking(rows, items, 10))


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b"), (None, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (None, "b")], "item_id long, text string")
    assert best_documents(documents.limit(0), items).collect() == []
    assert best_documents(documents, items.limit(0)).collect() == []
    assert sorted((r.item_id or 0, r.doc_id) for r in best_documents(documents, items).collect()) == [(0, 1), (1, 1)]
