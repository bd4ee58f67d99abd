from collections import Counter

import numpy as np
import pytest

from tests.llm.rows import DOCUMENTS, document_rows, words_of
from tickerlens.llm import queries
from tickerlens.llm.mixing import mix_plan, mix_sources, mixed_documents, permuted, shard_draws


def expected_targets(sizes, weights, share, most):
    """Share by weight, cut what is too much, and share that again, until nothing is too much."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_to, rest = dict.fromkeys(names, 0.0), set(names), share * sum(sizes.values())
    while rest > 1e-9 and open_to:
        total = sum(weight[s] for s in open_to)
        for s in open_to:
            target[s] += rest * weight[s] / total
        rest = sum(max(0.0, target[s] - most * sizes[s]) for s in names)
        target = {s: min(t, most * sizes[s]) for s, t in target.items()}
        open_to = {s for s in open_to if target[s] < most * sizes[s]}
    return target


def test_each_source_gives_its_target_and_no_document_more_than_twice_its_words(spark):
    rows = document_rows()
    documents = spark.createDataFrame(rows, DOCUMENTS)
    known = {r[0]: (r[3], len(words_of(r[1]))) for r in rows}
    sizes, targets = mix_plan(documents, (5, 2, 1), 1.5, 2.0)
    by_source = Counter()
    for r in rows:
        by_source[r[3]] += len(words_of(r[1]))
    found = {r.source: r.target for r in targets.collect()}
    assert found == pytest.approx(expected_targets(by_source, (5, 2, 1), 1.5, 2.0))

    pieces = mix_sources(sizes.dropDuplicates(), targets, block_words=64, shard_words=5000)
    taken, given = Counter(), Counter()
    for r in pieces.collect():
        taken[r.id] += r.words
        given[known[r.id][0]] += r.words
    assert all(n <= 2 * known[i][1] for i, n in taken.items())
    # The two repeated rows count once in the mix, but twice in the sizes.
    assert all(abs(given[s] - t) <= 600 for s, t in found.items())
    assert sorted(pieces.collect()) == sorted(mix_sources(sizes.dropDuplicates(), targets, block_words=64, shard_words=5000).collect())

    texts = Counter()
    originals = {r[0]: words_of(r[1]) for r in rows}
    for r in mixed_documents(documents, pieces).collect():
        texts[r.doc_id] += len(words_of(r.text))
        assert r.row == r.doc_id and not Counter(words_of(r.text)) - Counter(originals[r.doc_id])
    assert texts == taken


def test_exact_targets_and_whole_texts(spark):
    rows = [(i, f" a{i}  b\nc " * (i + 1), "s" if i % 3 else "t") for i in range(40)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes, targets = mix_plan(documents, (1,), 2.0, 2.0)
    mixed = mixed_documents(documents, mix_sources(sizes, targets, block_words=7))
    assert sorted((r.doc_id, r.text) for r in mixed.collect()) == sorted((i, t) for i, t, _ in rows for _ in range(2))


def test_counts_are_those_of_the_written_mix(spark, scratch_dir, monkeypatch):
    spark.createDataFrame(document_rows(), DOCUMENTS).dropDuplicates(["doc_id"]).write.parquet(f"{scratch_dir}/documents.parquet")
    monkeypatch.setattr(queries, "work_path", lambda spark, *parts: f"{scratch_dir}/mix")
    found = {r.doc_id: r.taken for r in queries.source_mix(spark, scratch_dir).collect()}
    written = Counter()
    for r in spark.read.parquet(f"{scratch_dir}/mix").collect():
        written[r.doc_id] += len(words_of(r.text))
    assert sum(written.values()) > 0 and found == {i: written[i] for i in found} and set(written) <= set(found)


def test_no_documents(spark):
    documents = spark.createDataFrame([], DOCUMENTS)
    sizes, targets = mix_plan(documents, (5, 2, 1), 1.5, 2.0)
    assert mixed_documents(documents, mix_sources(sizes, targets)).collect() == []


@pytest.mark.parametrize("size", [1, 2, 3, 5, 16, 17, 1000])
def test_permutation(size):
    assert sorted(permuted(np.arange(size), size, 9).tolist()) == list(range(size))


def test_every_shard_draws_its_sources():
    slots = np.array([600_000, 250_000, 3, 400_000])
    runs = list(shard_draws(slots, 400_000, seed=1))
    assert [first for first, _, _ in runs] == [0, 250_000]
    before, counts = (np.concatenate([run[i] for run in runs]) for i in (1, 2))
    assert (counts >= 0).all() and (counts.sum(axis=0) == slots).all()
    assert (before == np.cumsum(counts, axis=0) - counts).all()
    few = np.concatenate([counts for _, _, counts in shard_draws(slots, 50, seed=1)])
    assert len(few) == 50 and len({tuple(c) for c in few.tolist()}) > 45
    # Apart from the last ones, which even out the totals, shards are near the shares.
    assert abs(few[:45] / few[:45].sum(axis=1, keepdims=True) - slots / slots.sum()).max() < 0.02


def test_a_mix_has_several_shards(spark):
    documents = spark.createDataFrame([(i, "word " * 500, "st"[i % 2]) for i in range(60)], "doc_id long, text string, source string")
    sizes, targets = mix_plan(documents, (2, 1), 1.5, 2.0)
    words = Counter()
    for r in mix_sources(sizes, targets, block_words=50, shard_words=5000).collect():
        words[r.shard] += r.words
    assert sorted(words) == list(range(9)) and sum(words.values()) == 45_000 and all(4000 <= n <= 6000 for n in words.values())
