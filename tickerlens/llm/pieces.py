"""Encode texts as subword pieces of a SentencePiece model, and decode them back.

The best segmentation has the largest sum of piece scores (Viterbi). Texts are cut into words, each
distinct word of a batch is segmented once, and all words of one length advance together, byte by
byte: the hashes of all substrings that end there probe the sorted hashes of the pieces, and a
vectorised maximum keeps the best score and a pointer back.

Any text comes back unchanged. Bytes without a piece are encoded as byte pieces, and so is the
character that models use to write a space.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from tickerlens.llm.words import EXACT, Bytes, mix, powers_up_to, range_hashes, text_slices

SPACE = ord(" ")
#: Models write a space as this character.
SPACE_MARK = "▁"
DECODE_IDS = 300_000
#: Texts are encoded in runs of about this many bytes; a byte takes about a hundred while it is worked on.
ENCODE_BYTES = 1 << 19
#: Keys are found by their leading 20 bits.
_SHIFT = np.uint64(44)


class Pieces(NamedTuple):
    """A vocabulary. Piece i is ``data[offsets[i]:offsets[i + 1]]``; control pieces are empty.

    ``keys`` are the sorted hashes of the ordinary pieces, ``ids`` and ``scores`` theirs. Keys with
    the leading bits ``b`` are ``keys[bucket[b]:bucket[b + 1]]``. ``byte_ids`` has the piece of each
    byte. ``alone`` marks bytes that stand in no piece with others.
    """

    data: np.ndarray
    offsets: np.ndarray
    keys: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    bucket: np.ndarray
    byte_ids: np.ndarray
    byte_score: float
    longest: int
    alone: np.ndarray


def load_pieces(model_path: str) -> Pieces:
    """Read a SentencePiece model with byte pieces.

    Models trained by merging pairs score their pieces by rank: 0, -1, -2 and so on. Sums of ranks
    would favour many short pieces, so ranks are turned into the log frequencies that Zipf's law
    gives them. Scores of other models are used as they are.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    texts: list[bytes] = []
    byte_ids = np.full(256, -1, np.int32)
    ids, scores = [], []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            value = int(piece[1:-1], 16)
            byte_ids[value] = i
            texts.append(bytes([value]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            texts.append(b"")
        else:
            texts.append(piece.replace(SPACE_MARK, " ").encode())
            ids.append(i)
            scores.append(model.get_score(i))
    if (byte_ids < 0).any():
        raise ValueError(f"{model_path} has no piece for some bytes, so not every text could be restored")
    score = np.array(scores)
    if (score == np.round(score)).all():
        score = -np.log(2.0 + np.argsort(np.argsort(-score, kind="stable"), kind="stable"))
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    ids = np.array(ids)
    keys = range_hashes(EXACT[data], offsets[ids], offsets[ids + 1])
    order = np.argsort(keys)
    bucket = np.searchsorted(keys[order] >> _SHIFT, np.arange((1 << 20) + 1, dtype=np.uint64)).astype(np.int32)
    alone = np.ones(256, bool)
    alone[list({b for i in ids.tolist() if len(texts[i]) > 1 for b in texts[i]})] = False
    longest = max(len(texts[i]) for i in ids.tolist())
    return Pieces(data, offsets, keys[order], ids[order].astype(np.int32), score[order], bucket, byte_ids, float(score.min()) - 10, longest, alone)


def probe(keys: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Which of the (flat) hashes are keys, and their positions among the keys."""
    lead = (keys >> _SHIFT).astype(np.int64)
    place = pieces.bucket[lead]
    which = np.flatnonzero(pieces.bucket[lead + 1] > place)
    at, wanted, end = place[which], keys[which], pieces.bucket[lead[which] + 1]
    known, where = [], []
    while len(which):
        hit = pieces.keys[at] == wanted
        known.append(which[hit])
        where.append(at[hit])
        more = ~hit & (at + 1 < end)
        which, at, wanted, end = which[more], at[more] + 1, wanted[more], end[more]
    return (np.concatenate(known), np.concatenate(where)) if known else (which, at)


def segment(words: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """The best pieces of words of equal length, given as rows of bytes.

    Returns all piece ids, word after word, and the number of each word's pieces.
    """
    count, size = words.shape
    power, inverse = powers_up_to(size + 1)
    sums = np.zeros((count, size + 1), np.uint64)
    np.cumsum(EXACT[words] * power[:-1], axis=1, out=sums[:, 1:])
    best = np.zeros((count, size + 1))
    back = np.zeros((count, size + 1), np.int64)
    piece = np.zeros((count, size + 1), np.int32)
    row = np.arange(count)
    for end in range(1, size + 1):
        starts = np.arange(max(0, end - pieces.longest), end)
        keys = mix((sums[:, end, None] - sums[:, starts]) * inverse[starts])
        at, found = probe(keys.ravel(), pieces)
        total = np.full(keys.size, -np.inf)
        total[at] = best[at // len(starts), starts[at % len(starts)]] + pieces.scores[found]
        ids = np.empty(keys.size, np.int32)
        ids[at] = pieces.ids[found]
        choice = total.reshape(keys.shape).argmax(axis=1)
        score = total[row * len(starts) + choice]
        by_byte = best[:, end - 1] + pieces.byte_score
        best[:, end] = np.maximum(score, by_byte)
        back[:, end] = np.where(score >= by_byte, starts[choice], end - 1)
        piece[:, end] = np.where(score >= by_byte, ids[row * len(starts) + choice], pieces.byte_ids[words[:, end - 1]])

    used = np.zeros((count, size + 1), bool)
    rows, at = row, np.full(count, size)
    while len(rows):
        used[rows, at] = True
        at = back[rows, at]
        rows, at = rows[at > 0], at[at > 0]
    return piece[used], used.sum(axis=1)


def gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges ``data[start:start + size]``, one after the other."""
    ends = np.cumsum(sizes)
    return data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)]


def encode_slice(texts: Bytes, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts, one after the other, and their number per text.

    As models expect, a text that isn't empty is encoded with a space before it.
    """
    filled = np.flatnonzero(np.diff(texts.offsets))
    if not len(filled):
        return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
    data = np.insert(texts.data, texts.offsets[filled], SPACE)
    first = texts.offsets[filled] + np.arange(len(filled))
    space, alone = data == SPACE, pieces.alone[data]
    opens = space | alone
    opens[1:] &= ~space[:-1] | alone[1:]
    opens[1:] |= alone[:-1]
    opens[first] = True
    start = np.flatnonzero(opens)
    end = np.append(start[1:], len(data))
    _, sample, word = np.unique(range_hashes(EXACT[data], start, end), return_index=True, return_inverse=True)

    size = (end - start)[sample]
    order = np.argsort(size, kind="stable")
    cuts = np.flatnonzero(np.diff(size[order])) + 1
    ids, counts = [], np.zeros(len(sample), np.int64)
    for group in np.split(order, cuts):
        step = max(1, 4_000_000 // (int(size[group[0]]) * 32))
        for part in (group[i : i + step] for i in range(0, len(group), step)):
            got, counts[part] = segment(data[start[sample[part]][:, None] + np.arange(size[part[0]])], pieces)
            ids.append(got)
    where = np.zeros(len(sample), np.int64)
    where[order] = np.cumsum(counts[order]) - counts[order]
    text = filled[np.searchsorted(first, start, "right") - 1]
    return gather(np.concatenate(ids), where[word], counts[word]), np.bincount(text, counts[word], len(texts)).astype(np.int64)


def decode_ids(ids: np.ndarray, counts: np.ndarray, pieces: Pieces) -> list[bytes]:
    """The bytes of texts given as piece ids, one text after the other, without the leading space."""
    sizes = pieces.offsets[ids + 1] - pieces.offsets[ids]
    data = gather(pieces.data, pieces.offsets[ids], sizes).tobytes()
    ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(counts)]
    begins = np.concatenate([[0], ends[:-1]])
    return [data[a + (data[a : a + 1] == b" ") : b] for a, b in zip(begins.tolist(), ends.tolist())]


def encoded(column: pa.Array, pieces: Pieces) -> Iterator[pa.Array]:
    """The piece ids of a column of texts, in runs of about ENCODE_BYTES of text."""
    for part in text_slices(column, ENCODE_BYTES):
        ids, counts = encode_slice(part, pieces)
        null = column.slice(part.first, len(part)).is_null().to_numpy(zero_copy_only=False)
        yield pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32(), mask=np.append(null, False)), pa.array(ids, pa.int32()))


def decoded(column: pa.Array, pieces: Pieces) -> Iterator[pa.Array]:
    """The texts of a column of piece ids, in runs of about DECODE_IDS pieces."""
    counts = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    ids, ends, at = column.flatten().to_numpy(zero_copy_only=False), np.cumsum(counts), 0
    while at < len(counts):
        first = ends[at] - counts[at]
        to = max(at + 1, int(np.searchsorted(ends, first + DECODE_IDS)))
        texts = decode_ids(ids[first : ends[to - 1]].astype(np.int64), counts[at:to], pieces)
        null = column.slice(at, to - at).is_null().to_pylist()
        yield pa.array([None if n else t.decode(errors="replace") for t, n in zip(texts, null)], pa.string())
        at = to


def encode_texts(documents: DataFrame, model_path: str, text_column: str = "text", back: str | None = None) -> DataFrame:
    """``documents`` with ``tokens``: the piece ids of each text.

    With ``back``, a column of that name has the texts that the ids stand for. An empty text has no
    pieces, a null text null. Columns of these names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(load_pieces(model_path))
    made = StructType().add("tokens", ArrayType(IntegerType()))

    def encode(column: pa.Array) -> Iterator[list[pa.Array]]:
        for tokens in encoded(column, shared.value):
            if back is None:
                yield [tokens]
            else:
                at = 0
                for texts in decoded(tokens, shared.value):
                    yield [tokens.slice(at, len(texts)), texts]
                    at += len(texts)

    return with_arrow_columns(documents, text_column, made if back is None else made.add(back, StringType()), encode)


def decode_tokens(documents: DataFrame, model_path: str, tokens_column: str = "tokens", result: str = "text") -> DataFrame:
    """``documents`` with the texts that the piece ids in ``tokens_column`` stand for.

    The reverse of ``encode_texts``. Null gives null. Ids that don't form valid UTF-8 give replacement
    characters; ids outside the vocabulary are an error.
    """
    shared = documents.sparkSession.sparkContext.broadcast(load_pieces(model_path))
    return with_arrow_columns(documents, tokens_column, StructType().add(result, StringType()), lambda column: ([texts] for texts in decoded(column, shared.value)))


def with_arrow_columns(documents: DataFrame, source: str, made: StructType, function: Callable[[pa.Array], Iterator[list[pa.Array]]]) -> DataFrame:
    """``documents`` with the columns ``made``, which ``function`` computes from the column ``source``.

    The function yields them for a run of rows at a time. Each run is passed on by itself, so a task
    never holds the results of a whole batch.
    """
    rows = documents.select(F.col(source).alias("given"), F.struct("*").alias("row"))
    fields = [f"made_{i}" for i in range(len(made))]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for columns in function(batch.column(0)):
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(at, len(columns[0])), *columns], ["row", *fields])
                at += len(columns[0])

    schema = StructType([rows.schema["row"]])
    for name, field in zip(fields, made):
        schema = schema.add(name, field.dataType)
    columns = {c: F.col("row").getField(c) for c in documents.columns} | {f.name: F.col(name) for name, f in zip(fields, made)}
    return rows.mapInArrow(apply, schema).select(*[value.alias(name) for name, value in columns.items()])
