import os

import pyarrow as pa
import pytest

from tests.llm.rows import DOCUMENTS, document_rows
from tickerlens.llm.pieces import decode_tokens, encode_slice, encode_texts, load_pieces
from tickerlens.llm.words import text_slices


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def best_pieces(text, pieces):
    """One text, one byte after the other."""
    table = {pieces.data[pieces.offsets[i] : pieces.offsets[i + 1]].tobytes(): (s, int(i)) for i, s in zip(pieces.ids, pieces.scores)}
    data = b" " + text.encode() if text else b""
    best = [(0.0, [])]
    for end in range(1, len(data) + 1):
        ways = [(best[end - 1][0] + pieces.byte_score, best[end - 1][1] + [int(pieces.byte_ids[data[end - 1]])])]
        for start in range(max(0, end - pieces.longest), end):
            if data[start:end] in table:
                score, piece = table[data[start:end]]
                ways.append((best[start][0] + score, best[start][1] + [piece]))
        best.append(max(ways, key=lambda w: w[0]))
    return best[-1]


def test_segmentation_has_the_best_score(model):
    pieces = load_pieces(model)
    score = {int(i): s for i, s in zip(pieces.ids, pieces.scores)}
    texts = ["Hello  world\nab", "", "The quick brown fox jumps.", "  é ▁ 漢字\t", "a" * 70, "\n\n", " ", "naïve déjà-vu 12345"]
    ids, counts = encode_slice(next(text_slices(pa.array(texts))), pieces)
    at = 0
    for text, count in zip(texts, counts.tolist()):
        found = ids[at : at + count].tolist()
        at += count
        assert sum(score.get(i, pieces.byte_score) for i in found) == pytest.approx(best_pieces(text, pieces)[0])


def test_texts_come_back_unchanged(spark, model):
    rows = document_rows()
    encoded = encode_texts(spark.createDataFrame(rows, DOCUMENTS), model)
    decoded = decode_tokens(encoded, model, result="back").collect()
    assert len(decoded) == len(rows)
    assert all(r.back == r.text and (r.tokens is None) == (r.text is None) and r.row == r.doc_id for r in decoded)
    at_once = encode_texts(spark.createDataFrame(rows, DOCUMENTS), model, back="text").collect()
    assert sorted(((r.doc_id, r.text, r.tokens) for r in at_once), key=str) == sorted(((r.doc_id, r.text, r.tokens) for r in decoded), key=str)
    assert decode_tokens(encode_texts(spark.createDataFrame([], DOCUMENTS), model), model).collect() == []
