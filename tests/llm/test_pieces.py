"""Pieces against the sentencepiece library, and exact round trips with dropout."""

import os
import random

from sentencepiece import SentencePieceProcessor

from wayfare.llm.pieces import Pieces, encode_documents

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def texts(spark, sf001) -> list:
    given = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").limit(60).collect()]
    pick = random.Random(2)
    odd = ["", " ", "\n\n", "<s> </s> <unk> <0x41>", " \t a  b   c ", "\U0001f600é\0x", "a" * 5000, "x" + " " * 300]
    return given + odd + ["".join(pick.choices("ab é\n日\U0001f600 \t.", k=40)) for _ in range(50)]


def test_without_dropout_equals_the_library(spark, sf001):
    ours, model = Pieces(MODEL), SentencePieceProcessor(model_file=MODEL)
    for text in texts(spark, sf001):
        found = memoryview(ours.encode(text.encode())).cast("i").tolist() if text else []
        assert found == model.encode(text), text


def test_dropout_decodes_losslessly(spark, sf001):
    rows = [(i, text, "clash") for i, text in enumerate(texts(spark, sf001) + ["▁ ▁a \0▁", None])]
    table = spark.createDataFrame(rows, "doc_id long, text string, pieces string")
    plain = {r.doc_id: r for r in encode_documents(table, MODEL, 0.0).collect()}
    first, again, other = ({r.doc_id: r for r in encode_documents(table, MODEL, 0.2, seed).collect()} for seed in (1, 1, 2))
    decoder = Pieces(MODEL)
    for i, text, _ in rows:
        assert plain[i].lossless and first[i].lossless and other[i].lossless
        assert decoder.decode(first[i].pieces).decode() == (text or "")
        assert first[i].pieces == again[i].pieces
    assert sum(first[i].pieces != other[i].pieces for i, *_ in rows) > 50
    assert sum(r.n_pieces for r in first.values()) > sum(r.n_pieces for r in plain.values())
    assert encode_documents(table.limit(0), MODEL).count() == 0


def test_dropout_varies_by_place_document_and_copy(spark):
    pieces, word = Pieces(MODEL, 0.1, seed=3), "international\n"
    assert len({pieces.encode(word.encode(), key) for key in range(500)}) > 20
    found = memoryview(pieces.encode((word * 500).encode())).cast("i").tolist()
    assert len(set("|".join(pieces.written[i].decode() for i in found).split("\n"))) > 20
    rows = [(i, k, word * 50) for i in range(3) for k in range(2)]
    table = spark.createDataFrame(rows, "doc_id long, repeat int, text string")
    assert len({tuple(r.pieces) for r in encode_documents(table, MODEL).collect()}) == 6


def test_skips_are_independent_coins():
    pieces, chunk = Pieces(MODEL, 0.1), " international"
    taken, n = pieces.cut(chunk, 0)[1], 20_000
    plain = sum(pieces.skipped(key, 100)[0] >= taken for key in range(n)) / n
    assert abs(plain - 0.9**taken) < 0.02
    # What is remembered changes nothing.
    text = (chunk + " of the" + "a" * 60) * 40
    assert [pieces.encode(text.encode(), key) for key in range(50)] == [Pieces(MODEL, 0.1).encode(text.encode(), key) for key in range(50)]


def test_both_agendas_agree():
    pick = random.Random(8)
    pieces = Pieces(MODEL, 0.3, seed=5)
    for _ in range(300):
        parts = pick.choices("▁thea in", k=30)
        other = list(parts)
        pieces._merge_short(parts, 77)
        pieces._merge(other, 77)
        assert parts == [x for x in other if x]
