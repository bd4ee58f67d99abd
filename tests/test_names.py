"""Similar company names, compared with a look at every pair. All names are made up."""

import random

from tickerlens.operators.names import renamed_companies


def letters_apart(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_pairs_equal_those_of_all_names(spark):
    rng = random.Random(2)
    names = {"", "a", "B", "ab", "abc", "ACME", "Acme ", "acme", "É Co", "é co", "ö", "Fund, Series K", "Fund, Series L"}
    names |= {"".join(rng.choice("abc ") for _ in range(rng.randint(1, 9))) for _ in range(150)}
    for name in list(names)[:60]:
        at = rng.randint(0, len(name))
        names |= {name[:at] + rng.choice("xyé") + name[at + rng.randint(0, 1) :], name[:at] + name[at + 2 :]}
    rows = [(f"T{rng.randint(0, 150)}", name) for name in names for _ in range(2)] + [("T1", "ACME"), ("T1", "acme")]
    held = {}
    for ticker, name in rows:
        held.setdefault(name, set()).add(ticker)

    expected = set()
    for a in held:
        for b in held:
            distance = letters_apart(a.lower().strip(" "), b.lower().strip(" ")) if a < b else 9
            if distance <= 2:
                expected.add((a, b, distance, bool(held[a] & held[b])))
    found = [tuple(r) for r in renamed_companies(spark.createDataFrame(rows, "ticker string, name string")).collect()]
    assert len(found) == len(expected) and set(found) == expected
