from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from reachlens.llm import sentencepiece_codec as codec


@pytest.fixture(scope="module")
def vocabulary():
    return codec.load_vocabulary(codec.model_path())


def best_score(text: str, score: dict[str, float], unknown: float) -> float:
    """The plain dynamic program over all pieces."""
    best = [0.0] + [-np.inf] * len(text)
    for i in range(len(text)):
        best[i + 1] = max(best[i + 1], best[i] + unknown)
        for j in range(i + 1, min(len(text), i + 64) + 1):
            if text[i:j] in score:
                best[j] = max(best[j], best[i] + score[text[i:j]])
    return best[-1]


def test_segmentations_are_the_best_and_exact(vocabulary, odd_texts):
    model = sentencepiece.SentencePieceProcessor(model_file=codec.model_path())
    plain = [i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    score = {model.id_to_piece(i).replace(codec.MARKER, " "): vocabulary.score[i] for i in plain}
    texts = [(t or "")[:3000] for t in odd_texts] + ["漢字 🙂🙂 naïve  café\tx", " lead", "trail ", "    deep   indent"]
    rows = [(ids[a:b], t) for ids, offsets in codec.encode(vocabulary, pa.array(texts))
            for a, b, t in zip(offsets[:-1], offsets[1:], texts)]
    assert len(rows) == len(texts)
    for ids, text in rows:
        got, run = 0.0, b""
        for i in ids.tolist():
            if model.is_byte(i):
                run += bytes([int(np.flatnonzero(vocabulary.byte_id == i)[0])])
            else:
                got += vocabulary.score[i]
        got += len(run.decode()) * vocabulary.unknown
        assert got == pytest.approx(best_score(" " + text, score, vocabulary.unknown) if text else 0.0)


def test_every_text_decodes_to_itself(odd_docs, odd_texts):
    df = codec.encoded(odd_docs.withColumn("exact", F.lit("x")))
    rows = df.collect()
    assert len(rows) == len(odd_texts) and all(r["exact"] for r in rows)
    assert all(len(r["token_ids"]) == r["n_tokens"] for r in rows)
    assert all((r["n_tokens"] == 0) == (not odd_texts[r["doc_id"] // 3]) for r in rows)
    assert codec.encoded(odd_docs.limit(0)).count() == 0


def test_trie_holds_exactly_the_pieces():
    pieces = {b"a": 0, b"ab": 1, b"b": 2, bytes([255, 0]): 3, b"abc": 4}
    base, check, piece = codec.double_array(pieces)

    def find(text: bytes) -> int:
        state = 0
        for c in text:
            to = base[state] + c
            if check[to] != state:
                return -1
            state = to
        return piece[state]
    assert {p: find(p) for p in pieces} == pieces
    assert find(b"c") == find(b"ac") == find(bytes([255])) == -1


def test_long_unbroken_texts_are_finished_one_by_one(vocabulary):
    rng = np.random.default_rng(3)
    texts = ["".join(rng.choice(list("acgtäé漢"), n)) for n in (20_000, 900, 300, 5)]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    end = np.cumsum([len(t.encode()) for t in texts])
    start = np.concatenate([[0], end[:-1]])
    one_by_one, together = codec.segmented(vocabulary, data, start, end), codec.segmented(vocabulary, data, start, end, together=0)
    assert all(np.array_equal(a, b) for a, b in zip(one_by_one, together))
