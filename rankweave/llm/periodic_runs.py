"""Finding and collapsing runs: stretches of text that say the same thing over and over.

A run has a period: words that many places apart are the same. All maximal runs are found exactly.
For every period, places on a grid are compared with those one period on, and a grid a little
finer than the shortest run of that period meets each of them; the grids of all periods together
have few places, since they widen with the period. How far a match extends is answered in constant
time: only suffixes at the places of a difference cover are sorted, a few words are compared until
both places reach the cover, and the least common prefix between two sorted suffixes, looked up in a
sparse table, gives the rest. Texts in which no place of a grid matches for long are never sorted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankweave.llm import tables, words

SHORTEST = 24  # words in a run, at least
TIMES = 3  # periods in a run, at least

# Any two places reach one of these remainders together within 13 words.
_CYCLE, _COVER = 13, np.array([0, 1, 3, 9])
_INSIDE = np.isin(np.arange(2 * _CYCLE) % _CYCLE, _COVER)
_WAIT = np.array([[np.flatnonzero(_INSIDE[i:i + _CYCLE] & _INSIDE[j:j + _CYCLE])[0] for j in range(_CYCLE)] for i in range(_CYCLE)])


def _agreeing(codes: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many words from ``a`` and ``b`` on are the same, up to ``most``."""
    found, going = np.zeros(len(a), np.int64), np.arange(len(a))
    for step in range(int(most.max(initial=0))):
        going = going[most[going] > step]
        going = going[codes[a[going] + step] == codes[b[going] + step]]
        found[going] += 1
    return found


def _named(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Ranks of pairs; equal pairs share theirs."""
    return np.unique(left * (int(right.max(initial=0)) + 1) + right, return_inverse=True)[1]


class Extensions:
    """Answers how far the words at two places of ``codes`` agree.

    No two texts in ``codes`` may be followed by the same code, so that no match goes beyond its text.
    """

    def __init__(self, codes: np.ndarray):
        self.codes = np.concatenate([codes - codes.min(initial=0) + 1, np.zeros(2 * _CYCLE, np.int64)])
        names = self.codes
        for width in (1, 2, 4):
            names = _named(names[:-width], names[width:])
        whole = len(codes) // _CYCLE + 1
        places = (np.arange(whole)[:, None] * _CYCLE + _COVER).ravel()
        places = places[places < len(codes)]
        # Thirteen words are two overlapping stretches of eight; then the sorted length doubles.
        levels, step = [_named(names[places], names[places + _CYCLE - 8])], len(_COVER)
        while int(levels[-1].max(initial=0)) + 1 < len(places):
            after = np.zeros(len(places), np.int64)
            after[:-step] = levels[-1][step:] + 1
            levels.append(_named(levels[-1], after))
            step *= 2
        self.rank = levels[-1]
        order = np.argsort(self.rank)
        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(a), np.int64)
        for level in range(len(levels) - 2, -1, -1):
            step = len(_COVER) << level
            inside = np.flatnonzero(np.maximum(a, b) < len(places))
            same = inside[levels[level][a[inside]] == levels[level][b[inside]]]
            common[same] += _CYCLE << level
            a[same] += step
            b[same] += step
        first, last = places[order[:-1]] + common, places[order[1:]] + common
        common += _agreeing(self.codes, first, last, np.minimum(_CYCLE, len(self.codes) - np.maximum(first, last)))
        self.least = [common.astype(np.int32)]
        while 2 << (len(self.least) - 1) <= len(common):
            half = 1 << (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        wait = _WAIT[a % _CYCLE, b % _CYCLE]
        found = _agreeing(self.codes, a, b, wait)
        on = np.flatnonzero(found == wait)
        a, b = ((p[on] + wait[on]) // _CYCLE * len(_COVER) + np.searchsorted(_COVER, (p[on] + wait[on]) % _CYCLE) for p in (a, b))
        low, high = np.sort([self.rank[a], self.rank[b]], axis=0)
        level = np.frexp((high - low).astype(float))[1] - 1
        for i in np.unique(level):
            at = np.flatnonzero(level == i)
            found[on[at]] += np.minimum(self.least[i][low[at]], self.least[i][high[at] - (1 << i)])
        return found


def _laid(codes: np.ndarray, offsets: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(line, starts)``: the texts in ``order``, each between codes that occur once."""
    sizes = np.diff(offsets)[order]
    starts = np.cumsum(sizes + 1) - sizes
    line = np.empty(int(sizes.sum()) + len(sizes) + 1, np.int64)
    line[np.append(starts - 1, len(line) - 1)] = -1 - np.arange(len(sizes) + 1)
    inner = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    line[inner] = codes[np.repeat(offsets[order] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]
    return line, starts


def _grid(line: np.ndarray, starts: np.ndarray, sizes: np.ndarray, shortest: int, times: int) -> tuple[np.ndarray, np.ndarray]:
    """``(place, period)`` where a place on a period's grid has the same word one period on.

    The texts come by falling size, so those long enough for a period lie at the front.
    """
    places, periods = [np.zeros(0, np.int64)], []
    for period in range(1, int(sizes.max(initial=0)) // times + 1):
        texts = int(np.searchsorted(-sizes, -max(shortest, times * period), side="right"))
        if not texts:
            break
        end, step = starts[texts - 1] + sizes[texts - 1], max(shortest - period, (times - 1) * period, 1)
        found = np.flatnonzero(line[:end - period:step] == line[period:end:step])
        if len(found):
            places.append(found * step)
            periods.append(np.full(len(found), period))
    return np.concatenate(places), np.concatenate([places[0], *periods])


def runs(codes: np.ndarray, offsets: np.ndarray, shortest: int = SHORTEST, times: int = TIMES) -> np.ndarray:
    """``text, start, length, period`` of every run, as rows in that order.

    ``codes`` number the words, and text ``i`` has ``codes[offsets[i]:offsets[i + 1]]``. A run has
    ``shortest`` words and ``times`` periods, at least, goes as far as it can, and has its smallest
    period.
    """
    order = np.argsort(-np.diff(offsets), kind="stable")
    line, starts = _laid(codes, offsets, order)
    place, period = _grid(line, starts, np.diff(offsets)[order], shortest, times)
    # Most matches end after a few words on both sides, which are compared first.
    few = np.full(len(place), _CYCLE)
    padded = np.pad(line, _CYCLE)
    ahead = _agreeing(padded, place + _CYCLE, place + period + _CYCLE, few)
    back = _agreeing(padded[::-1], len(line) + _CYCLE - place, len(line) + _CYCLE - place - period, few)
    open_ = (ahead == _CYCLE) | (back == _CYCLE) | (ahead + back + period >= np.maximum(shortest, times * period))
    place, period = place[open_], period[open_]
    if not len(place):
        return np.zeros((0, 4), np.int64)
    at = np.searchsorted(starts, place, side="right") - 1
    texts, at = np.unique(at, return_inverse=True)
    inside = place - starts[texts][at]
    line, starts = _laid(codes, offsets, order[texts])
    place = starts[at] + inside
    ahead = Extensions(line)(place, place + period)
    back = Extensions(line[::-1])(len(line) - place, len(line) - place - period)
    length = ahead + back + period
    long = length >= np.maximum(shortest, times * period)
    found = np.stack([order[texts][at], place - back - starts[at], length, period], 1)[long]
    # A stretch that has several periods is a run of the smallest.
    found = found[np.lexsort(found.T[::-1])]
    same = (found[1:, :3] == found[:-1, :3]).all(1)
    return found[np.append(True, ~same)] if len(found) else found


def _collapsed(shortest: int, times: int):
    def work(texts: pa.Array) -> dict:
        offsets, found = words.split(texts)
        codes, _ = words.coded(found)
        listed = runs(codes, offsets, shortest, times)
        of, start, length, period = listed.T
        steps = np.zeros(len(found) + 1, np.int64)
        np.add.at(steps, offsets[of] + start + period, 1)
        np.add.at(steps, offsets[of] + start + length, -1)
        kept = np.cumsum(steps[:-1]) == 0
        ends = np.concatenate([[0], np.cumsum(kept)])[offsets]
        rest = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found.filter(pa.array(kept)))
        # Runs of one start follow by period, not by length.
        listed = listed[np.lexsort((period, start, of))]
        each = pa.StructArray.from_arrays([listed[:, i] for i in (1, 2, 3)], ["start", "length", "period"])
        return {"runs": pa.ListArray.from_arrays(pa.array(np.searchsorted(listed[:, 0], np.arange(len(texts) + 1)), pa.int32()), each),
                "collapsed": pc.binary_join(rest, " ")}
    return work


def collapsed(text: Column, shortest: int = SHORTEST, times: int = TIMES) -> Column:
    """``struct<runs, collapsed>`` of a text: its runs, and its words with each run's first period alone.

    ``runs`` has ``start``, ``length`` and ``period`` in words. Null, empty and short texts have no runs. A
    text is never cut: a very long one is searched as a whole, with memory in proportion to its words.
    """
    kind = "runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return tables.text_function(_collapsed(shortest, times), kind)(text)


def run_report(docs: DataFrame) -> DataFrame:
    """How many runs every text has, the one with most periods, and checksums of runs and collapsed text."""
    rest = F.col("longest.length") % F.col("longest.period")
    order = F.transform("runs", lambda r: F.struct(
        (-F.floor(r["length"] / r["period"])).alias("times"), (-(r["length"] % r["period"]) / r["period"]).alias("part"),
        r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = docs.select("doc_id", collapsed(docs["text"]).alias("of")).select("doc_id", "of.*").withColumn("longest", F.array_min(order))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        (1000 * F.floor(F.col("longest.length") / F.col("longest.period")) + F.floor(1000 * rest / F.col("longest.period"))).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
