"""Main text of HTML pages, by a linear-chain conditional random field over their blocks.

Each leaf block of a page is main text or not. Its ancestor tags and text
features give a score for both; a second score ties neighbours. Training fits
the likelihood of labelled pages, and Viterbi decoding finds the best labelling.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from wayfare.llm.hashed_text import descend
from wayfare.llm.page_blocks import Block, blocks_of, labelled_pages


class Model(NamedTuple):
    """weights: feature -> score of main text over the rest. links[a, b]: score of b after a."""

    weights: dict[str, float]
    links: np.ndarray


def fit_pages(pages: list[str], steps: int = 150) -> Model:
    """Train on pages whose elements carry data-main labels; all are held in memory."""
    chains = [blocks for html in pages if (blocks := blocks_of(html))]
    names = {f: k for k, f in enumerate(sorted({f for blocks in chains for b in blocks for f in b.features}))}
    n, longest = len(chains), max(map(len, chains))
    real, main = np.zeros((n, longest), bool), np.zeros((n, longest), np.int64)
    cell, feature = [], []
    for i, blocks in enumerate(chains):
        for j, block in enumerate(blocks):
            real[i, j], main[i, j] = True, block.main
            cell += [i * longest + j] * len(block.features)
            feature += [names[f] for f in block.features]
    cell, feature = np.array(cell), np.array(feature)
    both = real[:, 1:]
    seen = np.bincount((2 * main[:, :-1] + main[:, 1:])[both], minlength=4)

    def gradient(p: np.ndarray) -> np.ndarray:
        score = np.zeros((n, longest, 2))
        score[:, :, 1] = np.bincount(cell, weights=p[feature], minlength=n * longest).reshape(n, longest)
        links = p[len(names) :].reshape(2, 2)
        # Log sums over all labellings of the blocks up to, and after, each one.
        ahead, behind = score.copy(), np.zeros_like(score)
        for t in range(1, longest):
            ahead[:, t] += np.logaddexp.reduce(ahead[:, t - 1, :, None] + links, axis=1)
        for t in range(longest - 2, -1, -1):
            on = np.logaddexp.reduce(links + (score + behind)[:, t + 1, None, :], axis=2)
            behind[:, t] = np.where(both[:, t, None], on, 0)
        total = np.logaddexp.reduce(ahead[:, 0] + behind[:, 0], axis=1)
        likely = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total[:, None])
        pairs = np.exp(ahead[:, :-1, :, None] + links + (score + behind)[:, 1:, None, :] - total[:, None, None, None])
        error = np.where(real, likely - main, 0).ravel()
        unary = np.bincount(feature, weights=error[cell], minlength=len(names))
        return np.concatenate([unary, pairs[both].sum(axis=0).ravel() - seen]) / n + 1e-3 * p

    p = descend(gradient, np.zeros(len(names) + 4), 0.2, steps)
    return Model(dict(zip(names, p.tolist())), p[len(names) :].reshape(2, 2))


def main_blocks(blocks: list[Block], model: Model) -> list[Block]:
    """The main blocks under the best labelling."""
    (aa, ab), (ba, bb) = model.links.tolist()
    other, main, back = 0.0, 0.0, []
    for k, block in enumerate(blocks):
        score = sum(model.weights.get(f, 0.0) for f in block.features)
        if k:
            back.append((main + ba > other + aa, main + bb >= other + ab))
            other, main = max(other + aa, main + ba), max(other + ab, main + bb) + score
        else:
            main = score
    label, kept = int(main >= other), []
    for k in range(len(blocks) - 1, -1, -1):
        if label:
            kept.append(blocks[k])
        label = int(k > 0 and back[k - 1][label])
    return kept[::-1]


def main_text(html: Column, model: Model) -> Column:
    """Main text of whole pages, one line per block; empty for a null page or one without any."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @arrow_udf("string")
    def of(column: pa.Array) -> pa.Array:
        return pa.array(["\n".join(b.text for b in main_blocks(blocks_of(x.as_py() or ""), shared.value)) for x in column], pa.string())

    return of.asNondeterministic()(html)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page, with its length in code points."""
    model = fit_pages(list(labelled_pages()))
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    return pages.select("page_id", "url", main_text(F.col("html"), model).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
