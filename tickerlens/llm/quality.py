"""Quality rules for documents: measures of each text, and lines that many documents of a host share.

A line that stands in many different documents of a host is a menu, a notice or a footer. Such lines
are removed. A document that loses too much with them is rejected, as is one that is too short or
repeats itself. Everything is built from Spark's own expressions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens.sources.storage import checkpoint_dir

WHITESPACE = "\t\n\x0b\x0c\r "
SYMBOLS = "#*$%&|<>"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Limits(NamedTuple):
    """When lines and documents go.

    A line goes if it stands in at least ``line_documents`` different documents of its host and in
    ``line_share`` of them. For lines of ``long_line`` characters or more, whitespace aside,
    ``most_documents`` are enough however large the host is: such lines don't recur by chance, as "Yes."
    does. A document is rejected if it has fewer than ``words`` words, now or after
    its lines went, if more than ``repeated`` of its words are in repeated 3-word windows, or if
    less than ``left`` of its words are left.
    """

    line_documents: int = 10
    line_share: float = 0.02
    most_documents: int = 100
    long_line: int = 16
    words: int = 50
    repeated: float = 0.5
    left: float = 0.5


def computed_once(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words(text: Column) -> Column:
    """Runs of characters other than ASCII whitespace."""
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def characters_in(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def repeated_window_words(words: Column) -> Column:
    """How many words stand in a 3-word window that the text has twice or more.

    The hash of each window shares a number with the window's place. Sorted, equal windows are
    neighbours.
    """

    def of_places(bits: Column) -> Column:
        places = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        window = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
        tagged = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: window(i).bitwiseOR(places) - places + i)

        def count(tagged: Column) -> Column:
            same = lambda x, other: x.bitwiseOR(places) == other.bitwiseOR(places)
            twice = F.filter(tagged, lambda x, i: same(x, F.get(tagged, i + 1)) | same(x, F.get(tagged, i - 1)))
            found = F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(places)))
            gaps = lambda found: F.transform(found, lambda x, i: F.coalesce(F.least(F.get(found, i + 1) - x, F.lit(3)), F.lit(3)).cast("long"))
            return F.aggregate(computed_once(found, gaps), F.lit(0).cast("long"), lambda a, b: a + b)

        return computed_once(F.sort_array(tagged), count)

    return F.when(F.size(words) >= 3, computed_once(F.length(F.bin(F.size(words))), of_places)).otherwise(F.lit(0).cast("long"))


def text_measures(text: Column) -> Column:
    """A struct of measures of a text that isn't null."""
    filled = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, WHITESPACE, "")) > 0)
    return F.struct(
        computed_once(
            words(text), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_window_words(w).alias("n_repeat_words"))
        ).alias("by_word"),
        (F.length(text).cast("long") - characters_in(text, WHITESPACE)).alias("word_chars"),
        characters_in(text, SYMBOLS).alias("n_symbols"),
        computed_once(filled, lambda lines: (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")).alias("n_dup_lines"),
    )


def line_hash(line: Column, long_line: int) -> Column:
    """Equal for lines that differ only in case, digits and whitespace; null for lines without a word.

    Hashes of lines with ``long_line`` characters or more are odd, others are even.
    """
    plain = F.translate(line, CAPITALS + "123456789" + WHITESPACE, SMALL + "0" * 9)
    return computed_once(plain, lambda p: F.when(p != "", F.xxhash64(p).bitwiseOR(F.lit(1)) - (F.length(p) < long_line).cast("long")))


def text_lines(documents: DataFrame, host_column: str, text_column: str, long_line: int) -> DataFrame:
    """``host``, ``print`` (hash of the text) and ``line`` (hash) of each different line of each text.

    A null line stands for the text itself, so one count serves for lines and for hosts.
    """
    rows = documents.select(F.col(host_column).cast("string").alias("host"), F.col(text_column).cast("string").alias("text")).where("text IS NOT NULL")
    hashes = F.array_distinct(F.transform(F.split("text", "\n"), lambda line: line_hash(line, long_line)))
    prints = rows.select("host", F.xxhash64("text").alias("print"), hashes.alias("lines"))
    return prints.select("host", "print", F.explode(F.array_union(F.array(F.lit(None).cast("long")), "lines")).alias("line")).distinct()


def frequent_lines(lines: DataFrame, limits: Limits) -> DataFrame:
    """``host`` and ``line`` of the ``text_lines`` above the limits. Exact copies of a text count as one document."""
    counts = lines.groupBy("host", "line").agg(F.count(F.lit(1)).alias("documents"))
    hosts = counts.where("line IS NULL").select(F.col("host").alias("of"), F.col("documents").alias("all_documents"))
    share = limits.line_share * F.col("all_documents")
    is_long = F.col("line").bitwiseAND(F.lit(1)) == 1
    return (
        counts.where((F.col("documents") >= limits.line_documents) & F.col("line").isNotNull())
        .join(hosts, F.col("host").eqNullSafe(F.col("of")))
        .where(F.col("documents") >= F.when(is_long, F.least(share, F.lit(float(limits.most_documents)))).otherwise(share))
        .select("host", "line")
    )


def judge_documents(
    documents: DataFrame, limits: Limits = Limits(), host_column: str = "source", text_column: str = "text", broadcast_lines: int = 1000
) -> DataFrame:
    """``documents`` with measures, the text without frequent lines, and a verdict.

    Adds (or replaces) ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal to an
    earlier one), ``n_repeat_words`` (words in 3-word windows that repeat), ``clean_text``,
    ``base_failed`` (too short or repetitive) and ``kept``. A null text has zeros and fails. Null hosts
    are a host. Rows are judged one by one, repeated rows alike. Up to ``broadcast_lines`` frequent lines
    are sent to every task; more are joined to the texts that have them, by host and hash.
    """
    checkpoint_dir(documents.sparkSession)
    lines_of_texts = text_lines(documents, host_column, text_column, limits.long_line)
    frequent = frequent_lines(lines_of_texts, limits).checkpoint()
    own_host, own_text = F.col(host_column).cast("string"), F.col(text_column).cast("string")
    rows = documents.select(F.struct("*").alias("row"), own_host.alias("own_host"), F.xxhash64(own_text).alias("own_print"))
    same_host = F.col("own_host").eqNullSafe(F.col("host"))
    if frequent.count() <= broadcast_lines:
        joined = rows.join(F.broadcast(frequent.groupBy("host").agg(F.collect_list("line").alias("frequent"))), same_host, "left")
    else:
        found = lines_of_texts.alias("l").join(frequent.alias("f"), F.expr("l.host <=> f.host AND l.line = f.line"))
        found = found.groupBy("l.host", "l.print").agg(F.collect_list("l.line").alias("frequent"))
        joined = rows.join(found, same_host & (F.col("own_print") == F.col("print")), "left")
    joined = joined.select("row", F.col("row").getField(text_column).cast("string").alias("text"), "frequent")

    lines = F.split("text", "\n")
    rare = lambda line: ~F.coalesce(F.array_contains(F.col("frequent"), line_hash(line, limits.long_line)), F.lit(False))
    clean = F.when(F.col("frequent").isNull(), F.col("text")).otherwise(F.array_join(F.filter(lines, rare), "\n"))
    # Inlined one-element arrays compute each text's measures once.
    measured = joined.select(
        "row", "text", F.inline(F.array(F.struct(text_measures(F.coalesce("text", F.lit(""))).alias("m"), clean.alias("clean_text"))))
    ).select(
        "row",
        "clean_text",
        *[F.col(f"m.by_word.{c}") for c in ("n_words", "n_repeat_words")],
        *[F.col(f"m.{c}") for c in ("word_chars", "n_symbols", "n_dup_lines")],
        F.when(F.length("clean_text") < F.length("text"), F.size(words(F.col("clean_text")))).alias("words_left"),
    )
    failed = (F.col("n_words") < limits.words) | (100 * F.col("n_repeat_words") > round(100 * limits.repeated) * F.col("n_words"))
    depleted = F.coalesce((F.col("words_left") < limits.words) | (F.col("words_left") < limits.left * F.col("n_words")), F.lit(False))
    columns = {c: F.col("row").getField(c) for c in documents.columns}
    columns |= {c: F.col(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "clean_text")}
    columns |= {"base_failed": failed, "kept": ~failed & ~depleted}
    return measured.select(*[value.alias(name) for name, value in columns.items()])
