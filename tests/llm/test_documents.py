"""Quality rules and language identification."""

import random
from collections import Counter

from tests.llm.rows import DOCUMENTS, document_rows, prose, words_of
from tickerlens.llm.languages import Settings, identify_languages, learn_languages, training_sample
from tickerlens.llm.quality import Limits, judge_documents


def expected_measures(text):
    words, text = words_of(text), text or ""
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if words_of(line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_measures_of_every_text(spark):
    rows = document_rows() + [(900 + i, t, "en", "a", 0, "", i, "", "") for i, t in enumerate(["a b c a b c", "x x x x", "#a\n#a\n\n \n#a |", "a b a b a"])]
    found = judge_documents(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert len(found) == len(rows)
    texts = {r[0]: r[1] for r in rows}
    for r in found:
        measures = expected_measures(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures
        assert r.base_failed == (measures[0] < 50 or 100 * measures[4] > 50 * measures[0])
        assert not (r.base_failed and r.kept)
    assert judge_documents(spark.createDataFrame([], DOCUMENTS)).collect() == []


def test_shared_lines_go_and_depleted_documents_are_rejected(spark):
    rng = random.Random(4)
    menu = "Home 12 | News | Contact"
    rows = [(i, f"{menu.replace('12', str(i % 10))}\n{prose(rng, 80, 10**6)}", "h") for i in range(20)]
    long_menu = prose(rng, 70, 10**6).replace("\n", " ")
    rows += [(100 + i, f"{long_menu}\n{prose(rng, 12, 10**6)}", "h") for i in range(12)]
    rows += [(200 + i, rows[0][1].split("\n", 1)[1], "h") for i in range(30)]
    found = {r.doc_id: r for r in judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), Limits(line_share=0.1)).collect()}
    assert all(found[i].kept and found[i].clean_text == rows[i][1].split("\n", 1)[1] for i in range(20))
    assert not any(found[100 + i].kept for i in range(12))
    assert all(found[200 + i].kept for i in range(30))  # copies of one text aren't many documents


def test_a_footer_goes_however_large_its_host_is(spark):
    footer = "All rights reserved 2024"
    letters = str.maketrans("0123456789", "abcdefghij")  # lines that differ only in digits count as equal
    own = lambda i: " ".join(f"{i}x{k}" for k in range(60)).translate(letters)
    rows = [(i, own(i) + (f"\n{footer}\nYes." if i < 110 else ""), "h") for i in range(6000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for broadcast_lines in (1000, 0):
        found = judge_documents(documents, broadcast_lines=broadcast_lines).select("doc_id", "clean_text", "kept").collect()
        assert {r.doc_id: r.clean_text for r in found} == {i: text.replace(f"\n{footer}", "") for i, text, _ in rows}
        assert len(found) == len(rows) and all(r.kept for r in found)


def test_held_out_texts_are_recognised(spark):
    rng = random.Random(5)
    letters = {"aa": "abcdefg ", "bb": "nopqrst ", "cc": "éèàçùab "}
    text = lambda lang, size: "".join(rng.choice(letters[lang]) for _ in range(size))
    train = [(text(lang, 200), lang) for lang in letters for _ in range(60)] + [(None, "aa"), ("abc", None)]
    model = learn_languages(spark.createDataFrame(train, "text string, lang string"))
    test = [(text(lang, 120), lang) for lang in letters for _ in range(40)]
    found = identify_languages(spark.createDataFrame(test, "text string, score string"), model).collect()
    assert sum(r.lang_pred == lang for r, (_, lang) in zip(found, test)) >= 114
    assert all(0 <= r.score <= 1 for r in found)
    odd = identify_languages(spark.createDataFrame([(None,), ("",), ("12 !",), ("a",)], "text string"), model).collect()
    assert [r.lang_pred == "und" for r in odd] == [True, True, True, False] and odd[0].rejected


def test_nothing_to_learn_from(spark):
    nothing = spark.createDataFrame([("abc", None), (None, "aa")], "text string, lang string")
    assert learn_languages(nothing) is None and learn_languages(nothing.limit(0)) is None
    assert [(r.lang_pred, r.score, r.rejected) for r in identify_languages(nothing, None).collect()] == [("und", 0.0, True)] * 2
    model = learn_languages(spark.createDataFrame([("abc", "aa")], "text string, lang string"))
    assert identify_languages(nothing.limit(0), model).collect() == []


def test_copies_of_a_text_do_not_crowd_out_others(spark):
    rows = [("copied", "aa")] * 5000 + [(f"{lang} {i}", lang) for lang in ("aa", "bb") for i in range(100)]
    drawn = training_sample(spark.createDataFrame(rows, "text string, lang string"), Settings(documents=200)).collect()
    assert len(set(drawn)) == len(drawn) and min(Counter(r.lang for r in drawn).values()) > 90
