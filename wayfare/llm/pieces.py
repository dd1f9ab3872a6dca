"""SentencePiece encoding with seeded merge-dropout, and decoding.

Words are cut by byte-pair merges taken from an agenda, best score first. Each
candidate taken is skipped with a fixed chance, drawn anew at every place of every
document, so a word is cut differently from one place to the next; every cut
decodes to the same text.
"""

from __future__ import annotations

import os
import re
from array import array
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from wayfare.llm.text import Texts, mix, texts_of

#: Texts are taken apart where no piece reaches across, and what a chunk gives is remembered.
CHUNKS = re.compile(r" *[A-Za-zÀ-ɏ]+| *[^ \nA-Za-zÀ-ɏ]+| +|\n")
SPACE = "▁"
#: Stands for a space sign of the text itself, which no piece may hold.
_LITERAL = "\0" + SPACE
#: Cuts remembered before starting afresh: bounds a task's memory.
REMEMBERED = 500_000
#: Characters up to which a chunk's agenda is a plain list, which is faster than a heap there.
SHORT = 40
NEVER = float("inf")
NONE = (NEVER, -1)
_WORD = (1 << 64) - 1


class Pieces:
    """Encoder and decoder for the pieces of a byte-pair model with byte fallback."""

    def __init__(self, model_file: str, dropout: float = 0.0, seed: int = 0) -> None:
        """dropout: share of candidate merges skipped."""
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) for i in ids]
        self.pieces = {model.id_to_piece(i): (-model.get_score(i), i) for i in ids if not special[i]}
        crossing = [p for p in self.pieces if CHUNKS.fullmatch(p.replace(SPACE, " ")) is None]
        if crossing:
            raise ValueError(f"pieces that mix letters with other signs are not supported: {crossing[:3]}")
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        self.written = [b"" if special[i] else model.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        for byte, i in self.bytes.items():
            self.written[i] = bytes([byte])
        self.dropout, self.seed = dropout, seed
        #: Cuts by chunk, and by chunk and skipped candidates; see cut.
        self.known: dict[str | tuple[str, int], tuple[bytes, int]] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}}

    def skipped(self, key: int, most: int) -> list[int]:
        """Which of a document's candidates are skipped, in order; the last one is `most` or above."""
        if not self.dropout:
            return [most]
        start = mix(mix(np.array([key & _WORD], np.uint64)) + np.uint64(self.seed & _WORD))
        many, last, out = 16 + int(1.1 * most * self.dropout), -1, []
        while last < most:
            draws = mix(start + np.arange(len(out), len(out) + many, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            chances = ((draws >> np.uint64(11)) + np.uint64(1)) * 2.0**-53
            # Gaps between independent events are geometric.
            gaps = np.minimum(np.log(chances) / np.log1p(-self.dropout), most).astype(np.int64)
            out += (last + np.cumsum(gaps + 1)).tolist()
            last = out[-1]
        return out

    def encode(self, text: bytes, key: int = 0) -> bytes:
        """Piece numbers, as packed 32-bit integers, of a text with one space put before it.

        key: of the document. What is skipped depends on it, the seed and the place in the text.
        """
        if not text:
            return b""
        known, out, done, k = self.known, [], 0, 0
        skipped = self.skipped(key, 3 * len(text) + 3)
        for chunk in CHUNKS.findall(" " + text.decode()):
            found = known.get(chunk)
            if found is None or skipped[k] - done < found[1]:
                found = self._cut_anew(chunk, found, skipped, k, done)
            out.append(found[0])
            done += found[1]
            while skipped[k] < done:
                k += 1
        return b"".join(out)

    def _cut_anew(self, chunk: str, found: tuple[bytes, int] | None, skipped: list[int], k: int, done: int) -> tuple[bytes, int]:
        """The cut of a chunk that begins after `done` candidates, the k-th skip being the next."""
        skips, known, first = 0, self.known, k
        if len(chunk) <= SHORT:
            # A skip changes which candidates follow it, and how many, but none before it.
            while found and skipped[k] - done < found[1]:
                skips |= 1 << skipped[k] - done
                found = known.get((chunk, skips))
                k += 1
            if found:
                return found
        # A merge brings two candidates at most, so a chunk has fewer than this.
        most = 3 * len(chunk)
        marks = bytearray(b"0" * most)
        while skipped[first] - done < most:
            marks[done - skipped[first] - 1] = ord("1")
            first += 1
        skips = int(marks, 2)
        found = self.cut(chunk, skips)
        skips &= (1 << found[1]) - 1
        if len(known) >= REMEMBERED:
            known.clear()
        if not skips or len(chunk) <= SHORT:
            known[(chunk, skips) if skips else chunk] = found
        return found

    def decode(self, pieces: list[int]) -> bytes:
        return b"".join(map(self.written.__getitem__, pieces))[1:]

    def cut(self, chunk: str, skips: int) -> tuple[bytes, int]:
        """Packed piece numbers, and how many candidates were taken; bit k of `skips` skips the k-th of them."""
        parts = [SPACE if c == " " else _LITERAL if c == SPACE else c for c in chunk]
        taken = (self._merge_short if len(parts) <= SHORT else self._merge)(parts, skips)
        out = array("i")
        for part in parts:
            if found := self.pieces.get(part):
                out.append(found[1])
            elif part:
                out.extend([self.bytes[b] for b in (SPACE if part == _LITERAL else part).encode()])
        return out.tobytes(), taken

    def _merge_short(self, parts: list[str], skips: int) -> int:
        """Merge with a plain list as the agenda; its cost grows with the square of the length."""
        get, taken = self.pieces.get, 0
        agenda = [get(a + b, NONE)[0] for a, b in pairwise(parts)]
        while agenda and (score := min(agenda)) < NEVER:
            k = agenda.index(score)
            taken += 1
            if skips >> taken - 1 & 1:
                agenda[k] = NEVER
                continue
            parts[k] += parts.pop(k + 1)
            del agenda[k]
            if k:
                agenda[k - 1] = get(parts[k - 1] + parts[k], NONE)[0]
            if k < len(agenda):
                agenda[k] = get(parts[k] + parts[k + 1], NONE)[0]
        return taken

    def _merge(self, parts: list[str], skips: int) -> int:
        """Merge with a heap as the agenda; parts merged into the one before them become empty."""
        n, get, taken = len(parts), self.pieces.get, 0
        marks = f"{skips:b}"[::-1]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(found[0], k, k + 1, both) for k in range(n - 1) if (found := get(both := parts[k] + parts[k + 1]))]
        heapify(agenda)
        while agenda:
            score, left, right, both = heappop(agenda)
            if after[left] != right or parts[left] + parts[right] != both:
                continue
            taken += 1
            if marks[taken - 1 : taken] == "1":
                continue
            parts[left], parts[right] = both, ""
            after[left] = last = after[right]
            after[right] = -1
            if last < n:
                before[last] = left
                if found := get(more := both + parts[last]):
                    heappush(agenda, (found[0], left, last, more))
            if (first := before[left]) >= 0 and (found := get(more := parts[first] + both)):
                heappush(agenda, (found[0], first, left, more))
        return taken


def encoded(text: Column, key: Column, pieces: Pieces) -> Column:
    """Struct of the text's piece numbers and `lossless`, whether they decode to it.

    Null and empty texts have no pieces. Equal texts are encoded alike for one
    seed and `key`, a long.
    """
    # A vocabulary's size doesn't depend on the data.
    shared = SparkSession.active().sparkContext.broadcast(pieces)

    @arrow_udf("struct<pieces:array<int>,lossless:boolean>")
    def of(column: pa.Array, keys: pa.Array) -> pa.Array:
        found, lossless = _encoded(texts_of(column), keys.to_pylist(), shared.value)
        return pa.StructArray.from_arrays([found, lossless], names=["pieces", "lossless"])

    return of.asNondeterministic()(text, key)


def _encoded(texts: Texts, keys: list[int], pieces: Pieces) -> tuple[pa.Array, pa.Array]:
    out, lossless = [], []
    for first, part in texts.slices():
        data, bounds = part.data.tobytes(), part.offsets.tolist()
        for key, a, b in zip(keys[first:], bounds, bounds[1:]):
            out.append(np.frombuffer(pieces.encode(data[a:b], key), np.int32))
            lossless.append(pieces.decode(out[-1].tolist()) == data[a:b])
    offsets = np.append(0, np.cumsum([len(x) for x in out])).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([*out, np.zeros(0, np.int32)])), pa.array(lossless, pa.bool_())


def encode_documents(documents: DataFrame, model_file: str | None = None, dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """The rows without their text, plus pieces, n_pieces and lossless.

    model_file defaults to piece_bpe_32k.model in the folder that TOKENIZER_DIR
    names. Input columns named like the new ones are replaced. Merges are skipped
    anew for every document: by doc_id, text and, where there is such a column,
    `repeat`, the number of a copy.
    """
    pieces = Pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), dropout, seed)
    made = ("text", "pieces", "n_pieces", "lossless")
    others = [c for c in documents.columns if c not in made]
    key = F.xxhash64(*(c for c in ("doc_id", "repeat", "text") if c in documents.columns))
    found = documents.select(*others, encoded(F.col("text"), key, pieces).alias("made"))
    return found.select(*others, "made.pieces", F.size("made.pieces").alias("n_pieces"), "made.lossless")


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Every document as the pieces of one seeded segmentation."""
    return encode_documents(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
