import numpy as np
import pytest

from tests.llm.rows import DOCUMENTS, SMALL, document_rows, words_of
from tickerlens.llm import near_copies
from tickerlens.llm.near_copies import near_copy_groups


def expected_groups(rows, size, percent):
    """Compare all documents with each other."""
    sets = {}
    for doc_id, text, *_ in rows:
        words = words_of((text or "").translate(SMALL))
        sets[doc_id] = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), root(i)) for i in sets}


@pytest.mark.parametrize("size, percent, block", [(3, 90, 2_000_000), (5, 80, 2_000)])
def test_groups_equal_those_of_all_pairs(spark, size, percent, block):
    rows = document_rows()
    found = near_copy_groups(spark.createDataFrame(rows, DOCUMENTS), words=size, percent=percent, block_shingles=block).collect()
    assert len(found) == len(rows)
    expected = expected_groups(rows, size, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected
    assert len({g for _, g in expected.values()}) < len(expected) - 20


def test_empty_table_and_missing_id(spark):
    assert near_copy_groups(spark.createDataFrame([], DOCUMENTS)).collect() == []
    rows = [(None, "a b c d e f"), (4, "a b c d e f"), (3, "a b c d e f")]
    found = near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (3, 3), (4, 3)]


def test_texts_that_share_a_phrase_stay_apart_in_large_tables(spark, monkeypatch):
    """The table of frequencies is taken as full, as a large table of texts would leave it. The words are made up."""
    members = []

    def units(nodes, *others):
        members.append(nodes.select("component").distinct().count())
        return search_units(nodes, *others)

    search_units = near_copies.search_units
    monkeypatch.setattr(near_copies, "shingle_ranks", lambda texts, words: np.zeros(near_copies.BINS, np.uint8))
    monkeypatch.setattr(near_copies, "search_units", units)
    phrases = [" ".join(f"p{p}w{i}" for i in range(12)) for p in range(20)]
    rows = [(i, f"{phrases[i % 20]} {' '.join(f'd{i}w{k}' for k in range(60))} {phrases[i * 7 // 20 % 20]}") for i in range(400)]
    rows += [(1000 + i, f"{rows[i][1]} more") for i in range(5)]
    found = near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string"), words=3, percent=90).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i % 1000 for i, _ in rows}
    assert members == [5]


@pytest.mark.parametrize("ending, least, most", [("", 0, 0), (" copy{}", 300, 400)])
def test_texts_with_several_copies_stay_apart_from_others(spark, monkeypatch, ending, least, most):
    """Every text comes six times, and the table of frequencies is taken as full. Equal texts need no search. The words are made up."""
    members = []

    def units(nodes, *others):
        members.append(nodes.select("component").distinct().count())
        return search_units(nodes, *others)

    search_units = near_copies.search_units
    monkeypatch.setattr(near_copies, "shingle_ranks", lambda texts, words: np.zeros(near_copies.BINS, np.uint8))
    monkeypatch.setattr(near_copies, "search_units", units)
    phrases = [" ".join(f"p{p}w{i}" for i in range(12)) for p in range(20)]
    texts = [f"{phrases[i % 20]} {' '.join(f'd{i}w{k}' for k in range(60))} {phrases[i * 7 // 20 % 20]}" for i in range(400)]
    rows = [(1000 * k + i, text + ending.format(k)) for k in range(6) for i, text in enumerate(texts)]
    found = near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string"), words=3, percent=90).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i % 1000 for i, _ in rows}
    assert least <= members[0] <= most
