"""Near copies by circulant MinHash, compared with a look at every pair of documents."""

import numpy as np
import pytest

from tests.llm.rows import DOCUMENTS, document_rows
from tests.llm.test_near_copies import expected_groups
from tickerlens.llm.min_hashes import buckets, deduplicate


@pytest.mark.parametrize("size, block", [(2, 2_000_000), (5, 2_000)])
def test_groups_equal_those_of_all_pairs(spark, size, block):
    rows = document_rows(4)
    frame = spark.createDataFrame(rows, DOCUMENTS).repartition(7)
    found = deduplicate(frame, words=size, percent=80, block_shingles=block).collect()
    expected = expected_groups(rows, size, 80)
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert len({g for _, g in expected.values()}) < len(expected) - 20


def test_similar_sets_share_a_bucket():
    rng = np.random.default_rng(3)
    for size in (5, 60, 500):
        for _ in range(1000):
            tokens = rng.integers(0, 1 << 63, size, dtype=np.uint64)
            assert (buckets(tokens) == buckets(tokens[: -(-8 * size // 10)])).any()


def test_empty_table_and_missing_id(spark):
    assert deduplicate(spark.createDataFrame([], DOCUMENTS)).collect() == []
    rows = [(None, "a b c d e f"), (4, "a b c d e f"), (3, "a b c d e f"), (None, None), (5, "")]
    found = deduplicate(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [(0, 0, False), (0, 0, False), (3, 3, True), (4, 3, False), (5, 5, True)]
