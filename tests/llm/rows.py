"""Small tables for the tests, odd rows included. All texts are made up."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
#: doc_id, text, lang, source, n_chars, and columns whose names the operators use themselves.
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, id string, row int, tokens string, size string"


def words_of(text):
    return WORD.findall(text or "")


def prose(rng, words, vocabulary=400):
    """Sentences of made-up words, a few to a line."""
    out = []
    while len(out) < words:
        sentence = [f"w{rng.randrange(vocabulary):x}" for _ in range(min(words - len(out), rng.randint(4, 14)))]
        sentence[0] = sentence[0].capitalize()
        sentence[-1] += rng.choice([".", ".", "?", ".\n"])
        out += sentence
    return " ".join(out).replace("\n ", "\n")


def changed(rng, text, share):
    parts = text.split(" ")
    for _ in range(int(len(parts) * share)):
        parts[rng.randrange(len(parts))] = f"x{rng.randrange(10**6)}"
    return " ".join(parts)


def document_rows(seed=1):
    """Prose, exact and near copies of it, and odd texts: null, empty, blank, one word, very long."""
    rng = random.Random(seed)
    base = [prose(rng, rng.randint(20, 300), 5000) for _ in range(40)]
    texts = base + [base[0]] * 12 + [changed(rng, base[1], rng.choice([0.01, 0.03, 0.06])) for _ in range(25)]
    texts += [changed(rng, rng.choice(base), 0.02) for _ in range(20)]
    texts += [None, "", " \n\t", "one", "ONE", "two words", "Two  Words", "é 漢字 ▁ <|x|>", "\x00 nul", "no", prose(rng, 30000, 10**6), "a " * 5000]
    rows = [(i, t, rng.choice(["en", "fr", None]), rng.choice(["b", "b", "b", "a", "é", None]), len(t or ""), "x", i, None, "s") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows + rows[:2]
