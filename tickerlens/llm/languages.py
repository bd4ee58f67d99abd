"""Identify the language of texts by averaged subword embeddings and a linear softmax.

Subwords are all runs of 2, 3 and 4 bytes; each is hashed into a table of embeddings. A text is the
mean of its subwords' embeddings, and a linear layer gives the score of each language. Both are
trained together by stochastic gradient descent on a bounded sample. Part of the sample is kept out
to calibrate the probabilities and to set the score below which a prediction is rejected.

Embeddings and linear layer are multiplied once after training, so a prediction is a mean of
per-subword scores.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens.llm.words import EXACT, IGNORE_CASE, Bytes, mix, text_slices, words_of

BUCKET_BITS = 14
SIZES = (2, 3, 4)
UNKNOWN = "und"
_PLACES = EXACT[:4]


class Model(NamedTuple):
    """``scores`` has a row per subword bucket and a column per language."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    sharpness: float
    accepted_from: float


class Settings(NamedTuple):
    """The sample has about ``documents`` rows, equally many of each language as far as there are."""

    documents: int = 2000
    dimensions: int = 16
    epochs: int = 12
    rate: float = 20.0
    batch: int = 32
    held_out: float = 0.2
    precision: float = 0.99
    seed: int = 5


def subwords(texts: Bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size: the bucket of the subword at every byte, and where each text's subwords end."""
    values = IGNORE_CASE[texts.data]
    hashes = np.zeros(len(values), np.uint64)
    size = 0
    for place in range(max(SIZES)):
        count = max(0, len(values) - place)
        hashes = hashes[:count] + values[place:] * _PLACES[place]
        size += 1
        if size in SIZES:
            yield (mix(hashes) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.maximum(texts.offsets[:-1], texts.offsets[1:] - place)


def text_scores(texts: Bytes, table: np.ndarray) -> np.ndarray:
    """The mean row of ``table`` over each text's subwords; zeros for texts of one byte or none."""
    total = np.zeros((len(texts), table.shape[1]))
    count = np.zeros(len(texts))
    for buckets, ends in subwords(texts):
        starts = np.minimum(texts.offsets[:-1], len(buckets))
        ends = np.minimum(ends, len(buckets))
        for k in range(table.shape[1]):
            sums = np.concatenate([[0.0], np.cumsum(table[buckets, k])])
            total[:, k] += sums[ends] - sums[starts]
        count += ends - starts
    return total / np.maximum(count, 1)[:, None]


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def shares(column: pa.Array) -> np.ndarray:
    """A row per text: the share of its subwords in each bucket."""
    rows = []
    for texts in text_slices(column):
        counts = np.zeros((len(texts), 1 << BUCKET_BITS), np.float32)
        for buckets, ends in subwords(texts):
            for i, (a, b) in enumerate(zip(texts.offsets[:-1].tolist(), ends.tolist())):
                counts[i] += np.bincount(buckets[a:b], minlength=1 << BUCKET_BITS)
        rows.append(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
    return np.concatenate(rows)


def excerpts(texts: list[str], rng: np.random.Generator, words: int = 8) -> list[str]:
    """A few words from a random place of each text, so that short texts are learned too."""
    out = []
    for text in texts:
        parts = text.split()
        start = int(rng.integers(0, max(1, len(parts) - words + 1)))
        out.append(" ".join(parts[start : start + words]))
    return out


def train(texts: list[str], languages: list[str], settings: Settings) -> Model:
    rng = np.random.Generator(np.random.PCG64(settings.seed))
    names = sorted(set(languages))
    order = rng.permutation(len(texts))
    texts = [texts[i] for i in order]
    target = np.searchsorted(names, [languages[i] for i in order])
    kept_out = int(len(texts) * settings.held_out)
    data = np.concatenate([shares(pa.array(texts)), shares(pa.array(excerpts(texts, rng)))])
    target = np.concatenate([target, target])
    test = np.tile(np.arange(len(texts)) < kept_out, 2)

    table = rng.normal(0, 0.1, (data.shape[1], settings.dimensions)).astype(np.float32)
    layer, bias = np.zeros((settings.dimensions, len(names)), np.float32), np.zeros(len(names), np.float32)
    learn = np.flatnonzero(~test)
    for epoch in range(settings.epochs):
        rate = np.float32(settings.rate * (1 - epoch / settings.epochs))
        for part in np.array_split(rng.permutation(learn), max(1, len(learn) // settings.batch)):
            x = data[part]
            hidden = x @ table
            error = softmax(hidden @ layer + bias)
            error[np.arange(len(part)), target[part]] -= 1
            error /= len(part)
            back = error @ layer.T
            layer -= rate * hidden.T @ error
            bias -= rate / 100 * error.sum(axis=0)
            table -= rate * (x.T @ back)

    scores = table @ layer
    check = np.flatnonzero(test) if kept_out else learn
    raw = data[check] @ scores + bias
    loss = lambda sharpness: -np.log(softmax(raw * sharpness)[np.arange(len(check)), target[check]] + 1e-12).mean()
    sharpness = min(np.geomspace(0.1, 10, 41), key=loss)
    chances = softmax(raw * sharpness)
    right = (chances.argmax(axis=1) == target[check])[np.argsort(-chances.max(axis=1))]
    precise = np.flatnonzero(np.cumsum(right) >= settings.precision * np.arange(1, len(right) + 1))
    accepted_from = np.sort(-chances.max(axis=1))[precise[-1]] * -1 if len(precise) else 1.0
    return Model(names, scores.astype(np.float64), bias.astype(np.float64), float(sharpness), float(accepted_from))


def training_sample(rows: DataFrame, settings: Settings) -> DataFrame:
    """Different rows of ``text`` and ``lang``, drawn by a hash of the text: equally many of each language."""
    texts = rows.select("lang", F.xxhash64("text").alias("print")).distinct()
    counts = {r["lang"]: r["count"] for r in texts.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(settings.documents).collect()}
    each = settings.documents / max(1, len(counts))
    odds = F.create_map(*[F.lit(x) for lang, count in counts.items() for x in (lang, min(1.0, each / count))]).cast("map<string,double>")
    chance = F.pmod(F.xxhash64("text", F.lit(settings.seed)), F.lit(1_000_000)) / 1_000_000
    # A common text may fall into the sample with all its copies; one of them is enough.
    return rows.where(chance < F.coalesce(F.try_element_at(odds, F.col("lang")), F.lit(0.0))).distinct()


def learn_languages(labelled: DataFrame, settings: Settings = Settings()) -> Model | None:
    """Train on ``labelled`` (``text`` and ``lang``; rows with a null aren't used). None if there are no such rows.

    The sample is drawn by a hash of the text, so the same table gives the same model. Its texts are
    used whole, in one task.
    """
    rows = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")).where("text IS NOT NULL AND lang IS NOT NULL")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sorted((text, lang) for b in batches for text, lang in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(tuple(train(*map(list, zip(*found)), settings)))], pa.binary())], ["model"])

    model = training_sample(rows, settings).repartition(1).mapInArrow(fit, "model binary").first()
    if model is None:  # so few texts that none was drawn
        model = rows.distinct().repartition(1).mapInArrow(fit, "model binary").first()
    return None if model is None else Model(*pickle.loads(model["model"]))


def identify_languages(documents: DataFrame, model: Model | None, text: Column | None = None) -> DataFrame:
    """``documents`` with ``lang_pred``, ``score`` (its calibrated probability) and ``rejected``.

    ``rejected`` marks predictions below the score from which the model was right often enough. A text
    that is null or has no letter is ``und`` with score 0, and rejected; without a model every text is.
    All columns stay; those with the names above are replaced.
    """
    if model is None:
        return documents.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "rejected": F.lit(True)})
    text = F.col("text").cast("string") if text is None else text
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.select(F.when(text.rlike(r"\p{L}"), text).alias("given"), F.struct("*").alias("row"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            chances = np.concatenate([softmax((text_scores(t, model.scores) + model.bias) * model.sharpness) for t in text_slices(batch.column(0))])
            known = ~batch.column(0).is_null().to_numpy(zero_copy_only=False)
            best = chances.argmax(axis=1)
            names = [model.languages[i] if k else UNKNOWN for i, k in zip(best.tolist(), known)]
            score = np.where(known, chances.max(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(names), pa.array(score), pa.array(~known | (score < model.accepted_from))], ["row", "lang_pred", "score", "rejected"])

    schema = rows.select("row").schema.add("lang_pred", "string").add("score", "double").add("rejected", "boolean")
    made = rows.mapInArrow(predict, schema)
    columns = {c: F.col("row").getField(c) for c in documents.columns} | {c: F.col(c) for c in ("lang_pred", "score", "rejected")}
    return made.select(*[value.alias(name) for name, value in columns.items()])
