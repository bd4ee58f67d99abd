"""Judge URLs by many pattern rules without trying each rule on each URL.

Every rule names literal tokens (runs of letters and digits) that a matching URL must contain. The
index lists each rule under the rarest of them, by frequency over all URLs. The tokens of a URL
fetch its candidate rules, and only their regular expressions run.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

TOKEN = re.compile(r"[a-z0-9]+")


class Rule(NamedTuple):
    """``name`` is reported; ``tokens`` are in every URL that ``pattern`` matches, A-Z as a-z."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]


def site_rule(verdict: str, site: str) -> Rule:
    """A rule for a host with its subdomains, and all paths with a beginning: ``example.net/en/``.

    Hosts match whatever the case of A-Z; paths match exactly. A part of the path that may go on
    (no ``/`` or other mark after it) isn't used as a token.
    """
    host, slash, path = site.partition("/")
    path = slash + path
    pattern = rf"(?s)\A(?>.*?://)(?:[^/?#]*\.)?(?i:{re.escape(host)})(?=[/?#]|\Z){re.escape(path)}"
    whole = [m.group() for m in TOKEN.finditer(path.lower()) if m.end() < len(path)]
    return Rule(site, verdict, pattern, (*TOKEN.findall(host.lower()), *whole))


#: Pages that hold no text of their own, judged where no other rule applies.
SERVICE_PAGES = tuple(
    Rule(word, "block", rf"(?i)://[^?#]*/{word}(?:[/?#.]|\Z)", (word,)) for word in ("login", "logout", "signin", "signup", "cart", "checkout")
)


def ascii_lower(text: str) -> str:
    return text.translate(_LOWER)


_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def token_counts(urls: DataFrame, tokens: set[str]) -> dict[str, int]:
    """How many rows of ``urls`` (one column, ``url``) have each of the tokens that rules use."""
    found = F.array_distinct(F.regexp_extract_all(F.translate("url", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit("[a-z0-9]+"), F.lit(0)))
    wanted = F.array(*[F.lit(t) for t in sorted(tokens)])
    rows = urls.select(F.explode(F.array_intersect(found, wanted)).alias("token")).groupBy("token").count().collect()
    return {row["token"]: row["count"] for row in rows}


def build_index(rules: Sequence[Rule], counts: dict[str, int]) -> dict[str, list[tuple[int, Rule]]]:
    """Rules with their places in ``rules``, under the rarest token of each; without tokens, under ''."""
    index: dict[str, list[tuple[int, Rule]]] = {}
    for i, rule in enumerate(rules):
        index.setdefault(min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default=""), []).append((i, rule))
    return index


def host_and_path(url: str | None) -> tuple[str, str]:
    """Host (A-Z in lower case) and path; both empty for null and for text without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    rest = re.split(r"[?#]", rest, maxsplit=1)[0]
    host, slash, path = rest.partition("/")
    return ascii_lower(host), slash + path


def judge_urls(pages: DataFrame, site_rules: Sequence[Rule], other_rules: Sequence[Rule] = SERVICE_PAGES, default: str = "allow", url_column: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``pattern_rule``.

    Of the matching ``site_rules`` the longest decides and is named in ``rule``. Where none matches,
    the first matching rule of ``other_rules`` decides and is named in ``pattern_rule``; else the
    verdict is ``default``. Null urls and texts that aren't URLs get the default. All columns stay;
    those with the names above are replaced. Rules are a driver-side list that every task receives.
    """
    rules = [*sorted(site_rules, key=lambda r: (-len(r.name), r.name)), *other_rules]
    counts = token_counts(pages.select(F.col(url_column).cast("string").alias("url")), {t for r in rules for t in r.tokens})
    shared = pages.sparkSession.sparkContext.broadcast(build_index(rules, counts))
    sites = len(site_rules)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = {token: [(i, rule, re.compile(rule.pattern)) for i, rule in found] for token, found in shared.value.items()}
        for batch in batches:
            made = []
            for url in batch.column(0).to_pylist():
                first = None
                if url is not None:
                    candidates = [c for token in {"", *TOKEN.findall(ascii_lower(url))} for c in index.get(token, ())]
                    first = next(((i, rule) for i, rule, pattern in sorted(candidates, key=lambda c: c[0]) if pattern.search(url)), None)
                name = first and first[1].name
                made.append((*host_and_path(url), name if first and first[0] < sites else None, first[1].verdict if first else default, name if first and first[0] >= sites else None))
            yield pa.RecordBatch.from_arrays([batch.column(1), *(pa.array(c, pa.string()) for c in zip(*made))], ["row", *names])

    names = ["host", "path", "rule", "verdict", "pattern_rule"]
    rows = pages.select(F.col(url_column).cast("string").alias("given"), F.struct("*").alias("row"))
    schema = StructType([StructField(c, rows.schema["row"].dataType if c == "row" else StringType()) for c in ("row", *names)])
    made = rows.mapInArrow(judge, schema)
    columns = {c: F.col("row").getField(c) for c in pages.columns} | {n: F.col(n) for n in names}
    return made.select(*[value.alias(name) for name, value in columns.items()])
