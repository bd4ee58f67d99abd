import random

from tests.llm.rows import DOCUMENTS, document_rows, prose, words_of
from tickerlens.llm.repeated_passages import drop_repeated_passages


def windows(text, size):
    words = words_of(text)
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def test_passages_stay_in_the_first_document_only(spark):
    rng = random.Random(3)
    passage = prose(rng, 70, 10**6)
    own = [prose(rng, 120, 10**6) for _ in range(30)]
    texts = {i: f"{t}\n{passage}\n{prose(rng, 40, 10**6)}" if i % 3 == 0 else t for i, t in enumerate(own)}
    found = {r.doc_id: r for r in drop_repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    for i, text in texts.items():
        if i == 0 or i % 3:
            assert found[i].text == text and found[i].removed_spans == []
        else:
            assert not windows(found[i].text, 35) & windows(passage, 35)
            assert len(windows(text, 5) - windows(found[i].text, 5)) < 85
            old, at, kept = text.encode(), 0, b""
            for a, b in zip(*[iter(found[i].removed_spans)] * 2):
                kept, at = kept + old[at:a], b
            assert (kept + old[at:]).decode() == found[i].text


def test_odd_rows(spark):
    rows = document_rows()
    found = drop_repeated_passages(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert len(found) == len(rows)
    texts = {r[0]: r[1] for r in rows}
    seen = {}
    for r in sorted(found, key=lambda r: r.doc_id):
        assert (r.text is None) == (texts[r.doc_id] is None) and r.row == r.doc_id
        for window in windows(r.text, 60):
            if len(set(window)) > 10:
                assert seen.setdefault(window, r.doc_id) == r.doc_id
    assert drop_repeated_passages(spark.createDataFrame([], DOCUMENTS)).collect() == []
    nameless = [(None, "A b c d. " * 30), (1, "A b c d. " * 30)]
    assert len(drop_repeated_passages(spark.createDataFrame(nameless, "doc_id long, text string")).collect()) == 2


def test_passages_inside_sentences_are_found(spark):
    rng = random.Random(6)
    plain = lambda words: " ".join(f"v{rng.randrange(10**6)}" for _ in range(words))
    makers = [plain, lambda words: prose(rng, words, 10**6)]
    passages = [makers[i % 2](51) for i in range(400)]
    rows = [(k * 1000 + i, f"{plain(20 + i % 9)} {p} {plain(20 + i % 7)}") for k in range(2) for i, p in enumerate(passages)]
    found = {r.doc_id: r.text for r in drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        passage, left = set(words_of(passages[i % 1000])), words_of(found[i])
        assert [w for w in words_of(text) if w not in passage] == [w for w in left if w not in passage]
        assert found[i] == text if i < 1000 else sum(w in passage for w in left) <= 21
