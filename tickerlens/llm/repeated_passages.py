"""Remove passages that repeat across documents, and keep their first occurrence.

A text is cut into sentences, and these into pieces of up to ``PIECE`` words. Below, "sentence" means
such a piece. At every sentence a span begins: the shortest run of sentences with at least ``WORDS``
words. Equal spans are found by joining their hashes over all documents. The occurrence in the
document with the smallest id is the first one; sentences covered by any other occurrence are removed.

A passage may begin and end inside a sentence. Its outer words are then cut by what surrounds them, so
up to ``4 * PIECE - 3`` of its words aren't covered, and stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tickerlens.llm.arrow_groups import list_column
from tickerlens.llm.words import Bytes, range_hashes, text_slices, words_of

#: A span has at least this many words.
WORDS = 15
#: Of so many words in a row within a sentence, the one with the smallest hash ends a piece. So pieces
#: have no more words, and the same words are cut alike wherever they stand.
PIECE = 6

_ENDS_SENTENCE = np.zeros(256, bool)
_ENDS_SENTENCE[list(b".!?")] = True


class Sentences(NamedTuple):
    """Sentence i covers words ``[first_word[i], end_word[i])`` and bytes ``[start[i], end[i])``."""

    text: np.ndarray
    first_word: np.ndarray
    end_word: np.ndarray
    start: np.ndarray
    end: np.ndarray


class Spans(NamedTuple):
    """Span i begins at sentence ``sentence[i]`` and ends before sentence ``end[i]``."""

    sentence: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def sentences_and_spans(texts: Bytes) -> tuple[Sentences, Spans]:
    words = words_of(texts)
    count = len(words.hash)
    if not count:
        none = np.empty(0, np.int64)
        return Sentences(none, none, none, none, none), Spans(none, none, np.empty(0, np.uint64))
    lines = np.concatenate([[0], np.cumsum(texts.data == ord("\n"))])
    last = _ENDS_SENTENCE[texts.data[words.end - 1]]
    last[:-1] |= (lines[words.start[1:]] > lines[words.end[:-1]]) | (words.text[1:] != words.text[:-1])
    last[-1] = True
    if count >= PIECE:
        sentence = np.cumsum(last) - last
        smallest = np.arange(count - PIECE + 1) + np.lib.stride_tricks.sliding_window_view(words.hash, PIECE).argmin(axis=1)
        last[smallest[sentence[: len(smallest)] == sentence[PIECE - 1 :]]] = True

    end_word = np.flatnonzero(last) + 1
    first_word = np.concatenate([[0], end_word[:-1]])
    text = words.text[first_word]
    start = words.start[first_word]
    opens = np.diff(text, prepend=-1) != 0
    start[opens] = texts.offsets[text[opens]]
    end = np.append(start[1:], texts.offsets[text[-1] + 1])
    closes = np.append(opens[1:], True)
    end[closes] = texts.offsets[text[closes] + 1]
    sentences = Sentences(text, first_word, end_word, start, end)

    stop = np.searchsorted(end_word, first_word + WORDS) + 1
    begins = np.flatnonzero(stop <= len(text))
    begins = begins[text[stop[begins] - 1] == text[begins]]
    stop = stop[begins]
    return sentences, Spans(begins, stop, range_hashes(words.hash, first_word[begins], end_word[stop - 1]))


def first_in_text(spans: Spans, text: np.ndarray) -> np.ndarray:
    """Whether each span is the first with its hash in its text."""
    order = np.lexsort((spans.sentence, spans.hash, text))
    same = (np.diff(spans.hash[order], prepend=0) == 0) & (np.diff(text[order], prepend=-1) == 0)
    first = np.ones(len(order), bool)
    first[order[same]] = False
    return first


def span_hashes(texts: DataFrame) -> DataFrame:
    """``id`` and ``span`` (hash) of each distinct span of each text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                sentences, spans = sentences_and_spans(part)
                text = sentences.text[spans.sentence]
                first = first_in_text(spans, text)
                ids = batch.column(0).take(pa.array(part.first + text[first]))
                yield pa.RecordBatch.from_arrays([ids, pa.array(spans.hash[first].view(np.int64))], ["id", "span"])

    return texts.mapInArrow(find, "id long, span long")


def without_repeats(text: bytes, sentences: Sentences, spans: Spans, repeated: np.ndarray, min_words: int) -> tuple[bytes, list[int]]:
    """The text without the sentences covered by repeated spans, and the byte ranges removed."""
    edge = np.zeros(len(sentences.text) + 1, np.int64)
    np.add.at(edge, spans.sentence[repeated], 1)
    np.add.at(edge, spans.end[repeated], -1)
    covered = np.concatenate([[False], np.cumsum(edge)[:-1] > 0, [False]])
    starts, ends = np.flatnonzero(covered[1:] & ~covered[:-1]), np.flatnonzero(covered[:-1] & ~covered[1:])
    kept, removed, at = [], [], 0
    for a, b in zip(starts.tolist(), ends.tolist()):
        if sentences.end_word[b - 1] - sentences.first_word[a] >= min_words:
            kept.append(text[at : sentences.start[a]])
            at = int(sentences.end[b - 1])
            removed += [int(sentences.start[a]), at]
    return b"".join([*kept, text[at:]]), removed


def drop_repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = 0) -> DataFrame:
    """``documents`` with repeated passages removed from ``text_column``.

    With ``min_words``, stretches of fewer words stay, as stock phrases might.
    All columns stay; ``removed_spans`` is added (or replaced): start and end of each removed stretch,
    as byte offsets in the UTF-8 form of the old text, one after the other. Null texts stay null, and
    a text that wholly repeats an earlier one becomes empty. Ids are integers. Rows that repeat an id
    are one document and keep each other's passages; a row without an id is compared with nothing,
    but repeats within its own text are removed. The order of documents is that of their ids.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    spans = span_hashes(texts.where("id IS NOT NULL"))
    firsts = spans.groupBy("span").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where("first_id < last_id")
    later = (
        spans.join(firsts, "span")
        .where("id > first_id")
        .groupBy("id")
        .agg(F.collect_set("span").alias("spans"))
    )
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.struct("*").alias("row"))
    schema = StructType(
        [StructField("row", rows.schema["row"].dataType), StructField("text", StringType()), StructField("removed", ArrayType(LongType()))]
    )

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = [], []
            known = batch.column(2).to_pylist()
            null = batch.column(0).is_null().to_pylist()
            for part in text_slices(batch.column(0)):
                sentences, spans = sentences_and_spans(part)
                repeated = ~first_in_text(spans, sentences.text[spans.sentence])
                bounds = np.searchsorted(sentences.text, np.arange(len(part) + 1))
                span_bounds = np.searchsorted(spans.sentence, bounds)
                for i in range(len(part)):
                    a, b = span_bounds[i : i + 2]
                    found = repeated[a:b]
                    if known[part.first + i]:
                        found = found | np.isin(spans.hash[a:b].view(np.int64), known[part.first + i])
                    if null[part.first + i]:
                        texts.append(None)
                        removed.append(np.empty(0, np.int64))
                        continue
                    low, high = part.offsets[i : i + 2]
                    text = part.data[low:high].tobytes()
                    gone: list[int] = []
                    if found.any():
                        s, e = bounds[i : i + 2]
                        own = Sentences(*(x[s:e] for x in sentences))
                        own = own._replace(start=own.start - low, end=own.end - low)
                        text, gone = without_repeats(text, own, Spans(spans.sentence[a:b] - s, spans.end[a:b] - s, spans.hash[a:b]), found, min_words)
                    texts.append(text.decode())
                    removed.append(np.array(gone, np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(texts, pa.string()), list_column(removed)], ["row", "text", "removed"])

    text = F.col("row").getField(text_column).cast("string").alias("text")  # taken after the join, which so moves each text once
    cleaned = rows.join(later, "id", "left").select(text, "row", "spans").mapInArrow(clean, schema)
    columns = {c: F.col("row").getField(c) for c in documents.columns}
    columns |= {text_column: F.col("text"), "removed_spans": F.col("removed")}
    return cleaned.select(*[value.alias(name) for name, value in columns.items()])
