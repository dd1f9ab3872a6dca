"""Score texts by a hierarchical Pitman-Yor model of word pairs.

Every word has a restaurant for what follows it. A customer is an occurrence,
and a dish a word. New tables send a customer to the one parent restaurant that
all contexts share, whose own new tables draw on a uniform base. Each Gibbs sweep
first draws the parent's distribution, given all tables; given that and one
auxiliary number per restaurant, the tables of all pairs are independent, so each
is drawn from its exact conditional at the same time as the others. Predictive
probabilities are averaged over chains and the later sweeps.

Texts stay in blocks. Counts of words and pairs, and sums of tables, are
exchanged between blocks and buckets of the key space. The random draws of a
word or pair depend on its hash alone, so that all blocks that hold it agree.
"""

from __future__ import annotations

from functools import cache, partial
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.exchange import PACKED, answered, ask, beside, block_count, bucket_bounds, firsts_of, in_blocks, joined, packed, parted
from wayfare.llm.text import FOLDED, Texts, mix, texts_of, word_hashes, words_of
from wayfare.session import shuffles_freed

#: Ends every text and is the context of its first word.
END = np.uint64(0x5851F42D4C957F2D)
#: Pairs travel as seven bytes. Among 10^12 of them, one in 10^5 shares its hash with another.
PAIR_BITS = np.uint64(0xFFFFFFFFFFFFFF00)
#: Customers of a dish up to which the distribution of its tables is summed up in full.
EXACT = 100
#: Text in a block.
BLOCK_BYTES = 7_000_000
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


class Tokens(NamedTuple):
    """Tokens of a block: text, distinct word and distinct pair of each; sorted hashes of these."""

    docs: np.ndarray
    word: np.ndarray
    pair: np.ndarray
    words: np.ndarray
    pairs: np.ndarray

    def ends_of_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """First and second word of every distinct pair."""
        at = np.empty(len(self.pairs), np.int64)
        at[self.pair] = np.arange(len(self.pair))
        before = np.append(np.searchsorted(self.words, END), self.word[:-1])
        return before[at], self.word[at]


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys, and the place of each key among them."""
    order = np.argsort(keys)
    keys = keys[order]
    first = firsts_of(keys)
    place = np.empty(len(keys), np.int32)
    place[order] = np.cumsum(first) - 1
    return keys[first], place


def tokens_of(texts: Texts) -> Tokens:
    hashes, docs = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for first, part in texts.slices():
        words = words_of(part)
        n = np.bincount(words.docs, minlength=len(part)) + 1
        found = np.full(len(words.docs) + len(part), END)
        found[np.arange(len(words.docs)) + words.docs] = word_hashes(part.data, words.starts, words.ends, FOLDED)
        hashes.append(found)
        docs.append(np.repeat(np.arange(first, first + len(part)), n))
    tokens = np.concatenate(hashes)
    words, word = distinct(tokens)
    pairs, pair = distinct(mix(np.append(END, tokens[:-1]) * np.uint64(0x9E3779B97F4A7C15) + tokens) & PAIR_BITS)
    return Tokens(np.concatenate(docs), word, pair, words, pairs)


def uniform(keys: np.ndarray, draw: int) -> np.ndarray:
    """One number between 0 and 1 per key and draw."""
    return ((mix(keys + np.uint64(draw * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) >> np.uint64(11)) + 0.5) * 2.0**-53


def gamma(shape: np.ndarray, keys: np.ndarray, draw: int) -> np.ndarray:
    """Gamma variates by squeezed normal ones (Marsaglia and Tsang)."""
    d = np.where(shape < 1, shape + 1, shape) - 1 / 3
    out, left, tries = np.ones(len(shape)), np.arange(len(shape)), 1000 * draw
    while len(left):
        a, b, c = (uniform(keys[left], tries + k) for k in (1, 2, 3))
        x = np.sqrt(-2 * np.log(a)) * np.cos(2 * np.pi * b)
        v = np.maximum(1 + x / np.sqrt(9 * d[left]), 1e-12) ** 3
        fits = np.log(c) < x * x / 2 + d[left] * (1 - v + np.log(v))
        out[left[fits]] = (d[left] * v)[fits]
        left, tries = left[~fits], tries + 3
    return out * np.where(shape < 1, uniform(keys, 1000 * draw) ** (1 / np.minimum(shape, 1)), 1)


@cache
def log_seatings(discount: float) -> np.ndarray:
    """Log weight of all ways to seat n customers at t tables, in row n and column t."""
    out = np.full((EXACT + 1, EXACT + 1), -np.inf)
    out[1, 1] = 0
    for n in range(1, EXACT):
        stay = n - discount * np.arange(1, n + 1)
        out[n + 1, 1 : n + 1] = out[n, 1 : n + 1] + np.log(stay)
        out[n + 1, 1 : n + 2] = np.logaddexp(out[n + 1, 1 : n + 2], out[n, : n + 1])
    return out


def seated(customers: np.ndarray, weight: np.ndarray, discount: float, keys: np.ndarray, draw: int) -> np.ndarray:
    """Tables of each dish, given its customers; another table multiplies the chance by `weight`.

    Up to EXACT customers the distribution is summed up in full. Beyond, tables
    follow the nearest Poisson or normal distribution, which by then differs by
    less than a hundredth in its mean.
    """
    tables = np.minimum(customers, 1).astype(np.int64)
    # Most pairs occur once and need no draw.
    drawn = np.flatnonzero(customers > 1)
    customers, weight, chance = customers[drawn], weight[drawn], uniform(keys[drawn], draw)
    found, order = np.ones(len(drawn), np.int64), np.argsort(customers, kind="stable")
    sizes, firsts = np.unique(customers[order], return_index=True)
    for n, at in zip(sizes.tolist(), np.split(order, firsts[1:])):
        if n <= EXACT:
            for part in np.array_split(at, len(at) * n // (1 << 20) + 1):
                logs = log_seatings(discount)[n, 1 : n + 1] + np.multiply.outer(np.log(weight[part]), np.arange(1, n + 1))
                sums = np.cumsum(np.exp(logs - logs.max(axis=1, keepdims=True)), axis=1)
                found[part] = 1 + (sums < (chance[part] * sums[:, -1])[:, None]).sum(axis=1)
    many = np.flatnonzero(customers > EXACT)
    if len(many):
        found[many] = _many(customers[many], weight[many], discount, chance[many])
    tables[drawn] = found
    return tables


def _many(customers: np.ndarray, weight: np.ndarray, discount: float, chance: np.ndarray) -> np.ndarray:
    """Tables beside the largest one are nearly a Poisson number, thinned by the known total of customers."""
    low, high = np.full(len(weight), -200.0), np.zeros(len(weight))
    for _ in range(60):
        at = (low + high) / 2
        left = np.exp(at)
        more = weight * (1 - left) * left ** (discount - 1) > customers
        low, high = np.where(more, at, low), np.where(more, high, at)
    mean = weight * (1 - left**discount) / discount
    spread = weight * ((1 - left) * left ** (discount - 1) + (1 - left) ** 2 * (1 - discount) * left ** (discount - 2))
    deviation = np.sqrt(np.maximum(mean - customers.astype(float) ** 2 / spread, 0))
    term = np.exp(-np.minimum(mean, 30))
    total, few = term.copy(), np.zeros(len(mean))
    for k in range(1, 60):
        few += chance > total
        term = term * np.minimum(mean, 30) / k
        total += term
    normal = np.array([NormalDist().inv_cdf(x) for x in chance.tolist()])
    found = np.where(mean < 15, few, np.round(mean + deviation * normal))
    return np.clip(1 + found, 1, customers).astype(np.int64)


def summed(keys: list[np.ndarray], *values: list[np.ndarray]) -> list[np.ndarray]:
    """Place of every key of all lists among the distinct ones, then sums of the values per distinct key."""
    _, place = distinct(np.concatenate(keys))
    return [place, *(np.bincount(place, weights=np.concatenate(v)).astype(np.int64) for v in values)]


def planes(pairs: np.ndarray) -> np.ndarray:
    """Steps between sorted pairs, as their first bytes, then their second ones and so on, which compresses well."""
    return np.diff(pairs, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T[1:]


def from_planes(data: np.ndarray) -> np.ndarray:
    steps = np.ascontiguousarray(np.pad(data.reshape(7, -1), ((1, 0), (0, 0))).T)
    return np.cumsum(steps.view(np.uint64).ravel(), dtype=np.uint64)


def short(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts in a byte each, and those of 255 and more in full."""
    return np.minimum(counts, 255).astype(np.uint8), counts[counts >= 255].astype(np.int64)


def counts_of(payload: pa.Buffer, *types: type | None) -> list[np.ndarray]:
    """Arrays of a payload; None stands for counts written by short."""
    arrays, out = iter(parted(payload, *(t for x in types for t in ([x] if x else [np.uint8, np.int64])))), []
    for x in types:
        out.append(next(arrays))
        if x is None:
            out[-1] = out[-1].astype(np.int64)
            out[-1][out[-1] == 255] = next(arrays)
    return out


def score_texts(documents: DataFrame, discount: float = 0.75, strength: float = 20.0, chains: int = 2, sweeps: int = 4, unused: int = 2) -> DataFrame:
    """Log10 probability of every text under the model and under add-one word counts.

    Args:
        documents: doc_id, text and held_out, whether the model must not learn
            from the row; other columns are ignored.
        discount, strength: of all restaurants.
        chains, sweeps: independent samplers, and Gibbs sweeps of each. Another
            sweep reads the texts once more.
        unused: first sweeps of each chain that scores are not taken from, at
            least one, since a chain begins with a guess.

    Returns the columns of SCORES. Words are compared with A-Z as a-z; a null
    text is empty and has one token, its end. Rows without doc_id are scored
    too, repeated rows count as often as they occur, and a null held_out is
    false. Without training rows all words are alike. An empty table gives an
    empty one.
    """
    if not 1 <= unused < sweeps:
        raise ValueError(f"{unused} of {sweeps} sweeps unused")
    blocks = block_count(documents, BLOCK_BYTES)
    texts = in_blocks(documents.select("doc_id", "text", F.coalesce("held_out", F.lit(False)).alias("held_out")), blocks)
    # Every sweep reads the texts again.
    texts = texts.repartition("block").persist(StorageLevel.MEMORY_AND_DISK)

    def count(_: int, rows: pa.StructArray) -> list[tuple[int, bytes]]:
        tokens = tokens_of(texts_of(rows.field("text")))
        learn = ~rows.field("held_out").to_numpy(zero_copy_only=False)[tokens.docs]
        out = [tokens.words, np.bincount(tokens.word[learn], minlength=len(tokens.words)), tokens.pairs, np.bincount(tokens.pair[learn], minlength=len(tokens.pairs))]
        cuts = [bucket_bounds(x, blocks) for x in (tokens.words, tokens.pairs)]
        parts = [[x[a:b] for a, b in zip(cuts[k // 2], cuts[k // 2][1:])] for k, x in enumerate(out)]
        return [(k, joined(words, *short(c), planes(pairs), *short(n))) for k, (words, c, pairs, n) in enumerate(zip(*parts))]

    def counted(payloads: list[pa.Buffer]) -> list[bytes]:
        """All counts, whether a block is the first to hold a pair, and the tokens and distinct words learned."""
        words, word_counts, pairs, pair_counts = zip(*(counts_of(p, np.uint64, None, np.uint8, None) for p in payloads))
        pairs = [from_planes(x) for x in pairs]
        word, c = summed(words, word_counts)
        pair, n = summed(pairs, pair_counts)
        first = np.zeros(len(pair), bool)
        at = np.full(len(n), len(pair))
        np.minimum.at(at, pair, np.arange(len(pair)))
        first[at] = True
        totals = np.array([c.sum(), (c > 0).sum()])
        a, b = (np.cumsum([len(x) for x in lists])[:-1] for lists in (words, pairs))
        parts = np.split(c[word], a), np.split(n[pair], b), np.split(first, b)
        return [joined(totals, *short(c), *short(n), np.packbits(owned)) for c, n, owned in zip(*parts)]

    def known(rows: pa.StructArray, payloads: list[pa.Buffer]) -> tuple[Tokens, int, int, np.ndarray, np.ndarray, np.ndarray]:
        """Tokens, how many were learned, distinct ones, counts of words and pairs, and pairs that this block holds first."""
        tokens = tokens_of(texts_of(rows.field("text")))
        totals, c, n, owned = zip(*(counts_of(p, np.int64, None, None, np.uint8) for p in payloads[:blocks]))
        owned = np.concatenate([np.unpackbits(x, count=len(y)) for x, y in zip(owned, n)])
        return tokens, *np.sum(totals, axis=0).tolist(), np.concatenate(c), np.concatenate(n), owned

    def shares(payloads: list[pa.Buffer], words: int, keys: np.ndarray, draw: int) -> list[tuple[np.ndarray, ...]]:
        """For each chain: tables per restaurant, the parent's drawn distribution and its mean, and its tables in all."""
        sums, *found = zip(*(counts_of(p, np.int64, *[None] * 3 * chains) for p in payloads))
        sums, found, out = np.sum(sums, axis=0).reshape(chains, 2).tolist(), [np.concatenate(x) for x in found], []
        for chain, (customers, all_tables) in enumerate(sums):
            k, t, tables = found[3 * chain : 3 * chain + 3]
            # What the parent's own tables leave is spread over the base; its share of a word varies with these moments.
            base = (strength + discount * all_tables) / (words + 1)
            drawn = (1 - discount) * gamma(np.full(len(k), base / (1 - discount)), keys, 7 * (draw + chain) + 1)
            seen = np.flatnonzero(k)
            drawn[seen] += gamma(k[seen] - discount * t[seen], keys[seen], 7 * (draw + chain) + 2)
            out.append((tables, drawn / (strength + customers), (k - discount * t + base) / (strength + customers), all_tables))
        return out

    def seats_of(sweep: int, tokens: Tokens, n: np.ndarray, given: list[tuple[np.ndarray, ...]] | None) -> list[np.ndarray]:
        """Tables of every pair in each chain, drawn given the sums of the sweep before; a guess in the first sweep."""
        if given is None:
            return [np.ceil(n ** (0.4 + 0.6 * discount)).astype(np.int64)] * chains
        before, word = tokens.ends_of_pairs()
        out = []
        for chain, (tables, drawn, *_) in enumerate(given):
            number = gamma(strength / discount + tables, tokens.words, 7 * (sweep * chains + chain) + 3)
            out.append(seated(n, discount * number[before] * drawn[word], discount, tokens.pairs, 7 * (sweep * chains + chain) + 4))
        return out

    def seat(sweep: int, block: int, rows: pa.StructArray, payloads: list[pa.Buffer]) -> pa.Table:
        """Draw all tables anew; send those of the pairs that this block holds first, by dish and by restaurant."""
        tokens, total, words, _, n, owned = known(rows, payloads)
        # The parent's tables begin with a guess as well; a poor one takes many sweeps to forget.
        guess = int(words * (total / max(words, 1)) ** 0.4)
        keys, given, in_parent = tokens.words, None, np.full(chains, guess, np.int64)
        if sweep:
            given = shares(payloads[blocks:], words, keys, (sweep - 1) * chains)
            in_parent = [chain[3] for chain in given]
        before, word = tokens.ends_of_pairs()
        sums = [np.bincount(x, weights=tables, minlength=len(keys)).astype(np.int64) for tables in seats_of(sweep, tokens, n * owned, given) for x in (word, before)]
        cuts, facts = bucket_bounds(keys, blocks), np.append(words, in_parent)
        return packed(block, [(k, joined(keys[a:b], facts, *(y for x in sums for y in short(x[a:b])))) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))])

    def shared(sweep: int, payloads: list[pa.Buffer]) -> list[bytes]:
        """Per word the parent's customers and tables and the restaurant's tables, with the parent's customers and tables in all."""
        keys, facts, *sums = zip(*(counts_of(p, np.uint64, np.int64, *[None] * 2 * chains) for p in payloads))
        place, *sums = summed(keys, *sums)
        distinct_keys = np.empty(len(sums[0]), np.uint64)
        distinct_keys[place] = np.concatenate(keys)
        words, *in_parent = facts[0].tolist()
        columns, totals = [], []
        for chain, (k, tables) in enumerate(zip(sums[::2], sums[1::2])):
            draw = 7 * (sweep * chains + chain) + 5
            # One number for the whole parent, the same in every bucket.
            number = gamma(np.array([strength / discount + in_parent[chain]]), np.array([END]), draw)[0]
            t = seated(k, np.full(len(k), discount * number / (words + 1)), discount, distinct_keys, draw + 1)
            columns += [k, t, tables]
            totals += [k.sum(), t.sum()]
        ends = np.cumsum([len(x) for x in keys])[:-1]
        return [joined(np.array(totals), *(y for x in parts for y in short(x))) for parts in zip(*(np.split(x[place], ends) for x in columns))]

    def score(_: int, rows: pa.StructArray, payloads: list[pa.Buffer]) -> pa.Table:
        tokens, total, words, c, n, _ = known(rows, payloads)
        before, word = tokens.ends_of_pairs()
        chances, given = np.zeros(len(n)), None
        for number, sweep in enumerate(range(unused - 1, sweeps), 1):
            after = shares(payloads[number * blocks : (number + 1) * blocks], words, tokens.words, sweep * chains)
            if given:
                for seats, (tables, _, mean, _) in zip(seats_of(sweep, tokens, n, given), after):
                    chances += (np.maximum(n - discount * seats, 0) + (strength + discount * tables[before]) * mean[word]) / (strength + c[before])
            given = after
        docs, size = tokens.docs, len(rows)
        c = c[tokens.word]
        base = np.log10((c + 1) / (total + words + 1))
        chance = np.log10(chances / (chains * (sweeps - unused)))[tokens.pair]
        sums = [np.bincount(docs, minlength=size), np.bincount(docs[c > 0], minlength=size), np.full(size, total)]
        sums += [np.bincount(docs, weights=x, minlength=size) for x in (base, chance)]
        names = [field.split()[0] for field in SCORES.split(", ")]
        return pa.table([rows.field("doc_id"), rows.field("held_out"), *map(pa.array, sums)], names=names)

    def numbered(replies: DataFrame, place: int) -> DataFrame:
        """Replies that follow those of earlier places when payloads are put in order."""
        return replies.withColumn("bucket", (F.col("bucket") + place * blocks).cast("int"))

    with shuffles_freed(documents.sparkSession):
        counts = ask(texts, count, counted).checkpoint()
        rounds: list[DataFrame] = []
        for sweep in range(sweeps):
            heard = counts.union(numbered(rounds[-1], 1)) if rounds else counts
            rounds.append(answered(beside(texts, heard, partial(seat, sweep), PACKED), partial(shared, sweep)).checkpoint())
        heard = counts
        for place, replies in enumerate(rounds[unused - 1 :], 1):
            heard = heard.union(numbered(replies, place))
        found = beside(texts, heard, score, SCORES).checkpoint()
    texts.unpersist()
    return found


def text_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Model scores of all documents; a seventh of them, by a hash of doc_id, is held out."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(documents.select("doc_id", "text", held.alias("held_out")))
