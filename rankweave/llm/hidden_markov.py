"""Language-model scores from a hidden Markov model of words.

The model walks through a few latent states and emits a word in each. While Baum-Welch trains the
states, the most frequent words are symbols of their own and the others share the symbol of their
ending: every task adds up the expected transitions and emissions of its documents, and only those
sums travel. A last pass over the trained states then gives every listed word emissions of its own. A
text's likelihood is the exact forward recursion over all its words, scaled at every step.

Words are lower-cased in A-Z, and one end follows the last word of each text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankweave.llm import tables, words

STATES = 8
ROUNDS = 5
PRIOR = 300
WORD_PRIOR = 2  # times that every word is taken to have been seen in the states of its ending
OWN_SYMBOLS = 4096  # frequent words with a symbol of their own while the states are trained, at most
ENDINGS = 2048
TABLE_WORDS = 500_000  # listed words: every task holds their counts and emissions; the counts of others are joined
_PIECE = 256
_END = "\n"


def _ending(word: str) -> int:
    """The shared symbol of words that end in the same three characters, as far as room allows."""
    return xxhash.xxh32_intdigest(word[-3:]) % ENDINGS


def _distinct(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """``(offsets, codes, distinct)`` of the tokens of each text, the end included."""
    offsets, found = words.split(pc.ascii_lower(texts))
    codes, distinct = words.coded(found)
    return offsets + np.arange(len(offsets)), np.insert(codes, offsets[1:], len(distinct)), [*distinct, _END]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in words.slices(batch.column("text")):
            _, codes, distinct = _distinct(texts)
            yield pa.record_batch({"word": words.hashes(distinct).view(np.int64), "ending": np.fromiter(map(_ending, distinct), np.int32),
                                   "n": np.bincount(codes, minlength=len(distinct))})


def _most_frequent(counts: DataFrame, most: int) -> int:
    """The smallest count that at most ``most`` words reach."""
    sizes = counts.groupBy("n").agg(F.count("*").alias("words")).where(F.col("n") * most > 0)
    # Only the highest counts matter: of `most` different ones, the lowest is reached by as many words.
    top, total, least = sizes.orderBy(F.desc("n")).limit(min(most, 1 << 16)).collect(), 0, None
    for row in top:
        total += row["words"]
        if total > most:
            break
        least = row["n"]
    return least if least is not None else (top[0]["n"] + 1 if top else 1)


class Lexicon(NamedTuple):
    """Counts of the frequent words by sorted hash, and totals of all words."""

    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray  # of each listed word, then of each ending for all other words
    endings: np.ndarray  # of each listed word, then each ending itself
    shared: np.ndarray  # log10 of what the smoothed counts of each ending add up to
    tokens: int
    distinct: int

    @property
    def size(self) -> int:
        return int(self.symbols.max()) + 1


def lexicon(counts: DataFrame) -> Lexicon:
    """Collects at most ``TABLE_WORDS`` words and one total for each ending."""
    known = counts.where(F.col("n") >= _most_frequent(counts, TABLE_WORDS)).select("word", "ending", "n").toArrow()
    own = _most_frequent(counts, OWN_SYMBOLS)
    found, n = known.column("word").to_numpy().view(np.uint64), known.column("n").to_numpy()
    order = np.argsort(found)
    found, n, endings = found[order], n[order], known.column("ending").to_numpy()[order]
    symbols = np.where(n >= own, ENDINGS + np.cumsum(n >= own) - 1, endings)
    sums = np.full(ENDINGS, 0.5)
    total, distinct = 0, 0
    for row in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words"),
                                            F.sum(F.when(F.col("n") < own, F.col("n") + 0.5)).alias("shared")).collect():
        total, distinct = total + row["n"], distinct + row["words"]
        sums[row["ending"]] += row["shared"] or 0
    every = np.arange(ENDINGS)
    return Lexicon(found, n, np.append(symbols, every), np.append(endings, every), np.log10(sums), total, distinct)


def _encoder(shared):
    kind = pa.list_(pa.struct([("word", pa.int64()), ("times", pa.int32())]))

    def encode(texts: pa.Array) -> dict:
        known: Lexicon = shared.value
        offsets, codes, distinct = _distinct(texts)
        hashed = words.hashes(distinct)
        at = np.minimum(np.searchsorted(known.words, hashed), max(len(known.words) - 1, 0))
        there = known.words[at] == hashed if len(known.words) else np.zeros(len(hashed), bool)
        endings = np.fromiter(map(_ending, distinct), np.int64, len(distinct))
        counted = np.where(there, np.log10(np.where(there, known.counts[at], 1) + 0.5), 0) if len(known.words) else np.zeros(len(hashed))
        within = np.where(there, -counted, -known.shared[endings])  # what to add to the counts' share
        symbols = np.where(there, at, len(known.words) + endings)[codes].astype("<u4")
        rare = np.flatnonzero(~there[codes])
        keys, times = np.unique(words.owners(offsets)[rare] * len(distinct) + codes[rare], return_counts=True)
        starts = np.searchsorted(keys, np.arange(len(texts) + 1) * len(distinct))
        listed = pa.StructArray.from_arrays([hashed.view(np.int64)[keys % len(distinct)], times.astype(np.int32)], ["word", "times"])
        known_tokens, counted, within = (np.add.reduceat(v[codes], offsets[:-1]) for v in (there.astype(np.int64), counted, within))
        return {"n_tokens": np.diff(offsets), "n_known": known_tokens, "counted": counted, "within": within,
                "rare": pa.ListArray.from_arrays(pa.array(starts, pa.int32()), listed).cast(kind),
                "symbols": pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer((offsets * 4).astype(np.int32)), pa.py_buffer(symbols)])}
    return encode


class Model(NamedTuple):
    start: np.ndarray  # of each state
    moves: np.ndarray  # from state to state
    emits: np.ndarray  # symbols by states


def _symbols(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    sizes = pc.binary_length(column).to_numpy() // 4
    return np.frombuffer(b"".join(column.to_pylist()), "<u4"), sizes.astype(np.int64)


def log_likelihood(model: Model, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """log10 probability of each sequence, by the scaled forward recursion over all of them at once."""
    order = np.argsort(-sizes, kind="stable")
    begins = (np.cumsum(sizes) - sizes)[order]
    going = np.searchsorted(-sizes[order], -np.arange(1, sizes.max(initial=0) + 1), side="right")
    total, state = np.zeros(len(sizes)), np.tile(model.start, (len(sizes), 1))
    for t, n in enumerate(going):
        state = (state[:n] @ model.moves if t else state[:n]) * model.emits[symbols[begins[:n] + t]]
        scale = state.sum(1)
        total[:n] += np.log10(scale)
        state /= scale[:, None]
    out = np.empty(len(sizes))
    out[order] = total
    return out


def expected(model: Model, symbols: np.ndarray, sizes: np.ndarray) -> Model:
    """Expected counts of starts, moves and emissions."""
    starts, moves, shares = state_shares(model, symbols, sizes)
    return Model(starts, moves, np.stack([np.bincount(symbols, s, len(model.emits)) for s in shares.T], 1))


def state_shares(model: Model, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts and moves, and how likely each word is in each state, by forward and backward passes.

    Long texts are passed in pieces of 256 words, side by side; every word counts, only the state
    at which one piece ends is not handed to the next.
    """
    pieces = -(-sizes // _PIECE)
    of = np.repeat(np.arange(len(sizes)), pieces)
    nth = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    long = np.minimum(sizes[of] - nth * _PIECE, _PIECE)
    begins = (np.cumsum(sizes) - sizes)[of] + nth * _PIECE
    order = np.argsort(-long, kind="stable")
    begins, nth = begins[order], nth[order]
    going = np.searchsorted(-long[order], -np.arange(1, long.max(initial=0) + 1), side="right")
    settled = np.linalg.matrix_power(model.moves, 64)[0]
    state = np.where((nth == 0)[:, None], model.start, settled)
    forward, scales = [], []
    for t, n in enumerate(going):
        state = (state[:n] @ model.moves if t else state[:n]) * model.emits[symbols[begins[:n] + t]]
        scales.append(state.sum(1)[:, None])
        state = state / scales[-1]
        forward.append(state)
    moves, shares = np.zeros_like(model.moves), np.empty((len(symbols), len(model.start)))
    back = np.ones_like(state)
    for t in range(len(going) - 1, -1, -1):
        n = going[t]
        if len(back) < n:
            back = np.concatenate([back, np.ones((n - len(back), back.shape[1]))])
        at = begins[:n] + t
        shares[at] = forward[t] * back
        ahead = model.emits[symbols[at]] * back / scales[t]
        if t:
            moves += forward[t - 1][:n].T @ ahead
            back = ahead @ model.moves.T
    return shares[begins[nth == 0]].sum(0), moves * model.moves, shares


def _first_model(size: int, states: int) -> Model:
    """Lasting states that differ at random in what they emit."""
    emits = np.random.default_rng(11).gamma(1.0, size=(size, states)) + 0.1
    moves = np.full((states, states), 0.1 / (states - 1)) + np.eye(states) * (0.9 - 0.1 / (states - 1)) if states > 1 else np.ones((1, 1))
    return Model(np.full(states, 1 / states), moves, emits / emits.sum(0))


def train(coded: DataFrame, known: Lexicon, states: int = STATES, rounds: int = ROUNDS) -> Model:
    """Baum-Welch over all rows of ``coded (symbols)``; what comes back has a fixed size."""
    size = known.size
    model, symbol_of = _first_model(size, states), coded.sparkSession.sparkContext.broadcast(known.symbols)
    for _ in range(rounds):
        shared = coded.sparkSession.sparkContext.broadcast(model)

        def add_up(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            sums = None
            for batch in batches:
                for start in range(0, len(batch), 1000):
                    listed, sizes = _symbols(batch.column("symbols").slice(start, 1000))
                    got = expected(shared.value, symbol_of.value[listed], sizes)
                    got = np.concatenate([part.ravel() for part in got])
                    sums = got if sums is None else sums + got
            if sums is not None:
                place = np.flatnonzero(sums)
                yield pa.record_batch({"place": place, "value": sums[place]})

        rows = coded.select("symbols").mapInArrow(add_up, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
        sums = np.zeros(states + states * states + size * states)
        sums[rows.column("place").to_numpy()] = rows.column("value").to_numpy()
        start, moves, emits = np.split(sums, [states, states + states * states])
        start, moves, emits = start + 1e-3, moves.reshape(states, states) + 1e-3, emits.reshape(size, states)
        # As if each state had also emitted PRIOR words spread like all words, so it can emit every symbol.
        whole = emits.sum(1, keepdims=True) + 0.5
        emits = emits + PRIOR * whole / whole.sum()
        model = Model(start / start.sum(), moves / moves.sum(1, keepdims=True), emits / emits.sum(0))
    return model


def word_model(coded: DataFrame, known: Lexicon, model: Model) -> Model:
    """The trained ``model`` with emissions for each listed word, and for all others of each ending.

    A word is spread over the states as it was found in them, and rare words mostly as their ending is.
    The others' emissions are still to be multiplied by a word's share of the ending's counts.
    """
    states, size = len(model.start), len(known.symbols)
    shared, symbol_of = (coded.sparkSession.sparkContext.broadcast(v) for v in (model, known.symbols))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, place = np.zeros((size, states)), np.zeros(size, np.int64)
        for batch in batches:
            for start in range(0, len(batch), 1000):
                listed, sizes = _symbols(batch.column("symbols").slice(start, 1000))
                _, _, shares = state_shares(shared.value, symbol_of.value[listed], sizes)
                found = np.flatnonzero(np.bincount(listed, minlength=size))
                place[found] = np.arange(len(found))
                codes = place[listed]
                sums[found] += np.stack([np.bincount(codes, s, len(found)) for s in shares.T], 1)
        sums = np.round(sums * 1024) / 1024  # most are then zero and take little room in the shuffle
        place = np.flatnonzero(sums.any(1))
        if len(place):
            yield pa.record_batch([pa.array(place), *map(pa.array, sums[place].T)], ["place", *(f"s{i}" for i in range(states))])

    kind = "place long, " + ", ".join(f"s{i} double" for i in range(states))
    rows = coded.select("symbols").mapInArrow(add_up, kind).groupBy("place").agg(*[F.sum(f"s{i}").alias(f"s{i}") for i in range(states)]).toArrow()
    seen = np.zeros((size, states))
    if len(rows):
        seen[rows.column("place").to_numpy()] = np.stack([rows.column(f"s{i}").to_numpy() for i in range(states)], 1)
    shares_ending = (known.symbols == known.endings)[:, None]  # all but words with a symbol of their own
    n = len(known.words)

    def by_ending(values: np.ndarray) -> np.ndarray:
        """Sums over the rows of each ending, for every row of that ending."""
        return np.stack([np.bincount(known.endings, v, ENDINGS) for v in np.where(shares_ending, values, 0).T], 1)[known.endings]

    whole = by_ending(seen) + 1e-9
    usual = whole / whole.sum(1, keepdims=True)
    counts = np.append(known.counts + 0.5, np.zeros(ENDINGS))[:, None]
    total = 10.0 ** known.shared[known.endings][:, None]
    counts[n:] = np.maximum(total - by_ending(counts), 0.5)[n:]  # words that are not listed, and unseen ones
    spread = counts * (seen + WORD_PRIOR * usual) / (seen.sum(1, keepdims=True) + WORD_PRIOR)
    inside = spread / by_ending(spread)
    inside[n:] *= (total / counts)[n:]
    return Model(model.start, model.moves, model.emits[known.symbols] * np.where(shares_ending, inside, 1))


def likelihoods(docs: DataFrame, held_out: str, states: int = STATES, rounds: int = ROUNDS) -> DataFrame:
    """Scores all rows of ``docs (doc_id, text, held_out)`` with a model of those not held out.

    ``base_score`` is the log10 probability under smoothed word counts alone, ``score`` that under
    the hidden Markov model. A null or empty text is its end alone. Without any text to learn from,
    all words count as unseen.
    """
    spark = docs.sparkSession
    learned = docs.where(f"not {held_out}").select("text").mapInArrow(_count, "word long, ending int, n long")
    counts = tables.stored(learned.groupBy("word", "ending").agg(F.sum("n").alias("n")))
    known = lexicon(counts)
    shared = spark.sparkContext.broadcast(known)
    fields = "n_tokens long, n_known long, counted double, within double, rare array<struct<word:long,times:int>>, symbols binary"
    coded = tables.stored(docs.select("doc_id", held_out, tables.text_function(_encoder(shared), fields)(docs["text"]).alias("found"))
                          .select(F.monotonically_increasing_id().alias("row"), "doc_id", held_out, "found.*"))
    learned = coded.where(f"not {held_out}")
    model = spark.sparkContext.broadcast(word_model(learned, known, train(learned, known, states, rounds)))

    def walk(column: pa.Array) -> pa.Array:
        return pa.array(log_likelihood(model.value, *_symbols(column)))

    rare = coded.select("row", F.explode("rare").alias("of")).select("row", "of.*").join(counts.select("word", "n"), "word", "left")
    rare = rare.groupBy("row").agg(F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more"),
                                   F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more_known"))
    walked = coded.drop("rare").withColumn("walked", F.arrow_udf(walk, "double")("symbols")).drop("symbols")
    counted = F.col("counted") + F.coalesce("more", F.lit(0.0))
    every = math.log10(known.tokens + 0.5 * (known.distinct + 1))
    return walked.join(rare, "row", "left").select(
        "doc_id", held_out, "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"), (counted - F.col("n_tokens") * every).alias("base_score"),
        (F.col("walked") + F.col("within") + counted).alias("score"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is, under word counts and under the model; a fifth is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    return likelihoods(tables.documents(spark, tables_dir).select("doc_id", "text", held_out.alias("held_out")), "held_out")
