"""Quality rules from how public vocabularies split a text.

Clean prose needs few tokens for its characters, rarely falls back to single bytes, and spreads
its tokens widely. Each vocabulary measures characters per token, the share of byte-fallback
tokens and the entropy of the token distribution; a text outside the band of its script under
any vocabulary is rejected. Those bands are wide, as they hold for every language of a script. What
is normal for one language comes from the documents themselves: a text with far fewer characters
per token than the other texts of its language is rejected too.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankweave.llm import tables, tokens, words

VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_50k.tiktoken")


class Band(NamedTuple):
    """What a text of one script may measure. ``bits`` holds from 512 tokens on and less below."""

    least_chars: float
    most_chars: float
    byte_share: float
    bits: float


BANDS = {
    "latin": Band(1.2, 12, 0.2, 4),
    "greek": Band(0.4, 8, 0.3, 4),
    "cyrillic": Band(0.4, 8, 0.3, 4),
    "semitic": Band(0.3, 8, 0.5, 4),
    "indic": Band(0.2, 8, 0.8, 3.5),
    "east asian": Band(0.2, 6, 0.8, 4),
}

# First byte in UTF-8 of each script's letters; Latin has these and the ASCII letters.
_LEAD_BYTES = {"latin": (0xC3, 0xCA), "greek": (0xCE, 0xCF), "cyrillic": (0xD0, 0xD3), "semitic": (0xD6, 0xDB),
               "indic": (0xE0, 0xE0), "east asian": (0xE3, 0xED)}

FENCE = 1.5  # quartile distances below the lower quartile, Tukey's usual limit for outliers
LEAST_TEXTS = 50  # different texts from which a language's quartiles are taken

# In other scripts the vocabularies hold letters as single bytes, so that their tokens say nothing.
_NO_BAND = Band(0, np.inf, 1, 0)
_SAME_LETTER = re.compile(r"(\w)\1{2,}")

_REPEAT_WINDOW = 8
_FIELDS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
           "script string, chars_per_token double, byte_share double, token_bits double, kept boolean, "
           "all_chars_per_token array<double>")


def _other_script(text: str, least: int) -> str | None:
    """The most frequent script outside ``_LEAD_BYTES``, if such scripts have over ``least`` letters."""
    found = Counter()
    for letter, n in Counter(text).items():
        if letter.isalpha() and not any(a <= letter.encode()[0] <= b for a, b in ((0, 0x7F), *_LEAD_BYTES.values())):
            found[unicodedata.name(letter, "unnamed").split()[0].lower()] += n
    return max(found, key=found.get) if found.total() > least else None


def _scripts(texts: pa.Array) -> np.ndarray:
    """Name of the script with the most letters, Latin on a tie; not all have a band."""
    sizes = pc.binary_length(texts).to_numpy()
    data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
    ends = np.cumsum(sizes, dtype=np.int64)
    lead = np.full(256, -1, np.int8)
    lead[0xC2:] = len(BANDS)
    for i, name in enumerate(BANDS):
        first, last = _LEAD_BYTES[name]
        lead[first:last + 1] = i
    lead[ord("A"):ord("Z") + 1] = lead[ord("a"):ord("z") + 1] = 0
    found, counts = lead[data], []
    for i in range(len(BANDS) + 1):
        at = np.flatnonzero(found == i)
        counts.append(np.diff(np.searchsorted(at, ends), prepend=0))
    *listed, others = counts
    names, most = np.array(list(BANDS), object)[np.argmax(listed, axis=0)], np.max(listed, axis=0)
    for i in np.flatnonzero(others > most):
        names[i] = _other_script(texts[int(i)].as_py(), most[i]) or names[i]
    return names


def _duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Lines with a word that equal an earlier line of the same text."""
    lines = pc.split_pattern(texts, "\n")
    flat, of = lines.flatten(), words.owners(lines.offsets.to_numpy())
    full = pc.not_equal(pc.binary_length(pc.ascii_trim_whitespace(flat)), 0).to_numpy(zero_copy_only=False)
    codes, distinct = words.coded(flat.filter(pa.array(full)))
    seen = np.bincount(of[full], minlength=len(texts))
    return seen - np.bincount(np.unique(of[full] * (len(distinct) + 1) + codes) // (len(distinct) + 1), minlength=len(texts))


def _repeated_words(word_hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Words in windows that occur at least twice in the same text."""
    of = words.owners(offsets)
    windows = words.window_hashes(word_hashes, _REPEAT_WINDOW)
    inside = np.flatnonzero(of[:len(windows)] == of[_REPEAT_WINDOW - 1:]) if len(windows) else np.zeros(0, np.int64)
    keys = windows[inside] ^ (of[inside].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    ranked = np.sort(keys)
    twice = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
    repeated = inside[np.isin(keys, twice)] if len(twice) else inside[:0]
    return words.per_text(words.covered(repeated, _REPEAT_WINDOW, len(of)), offsets)


def _spread(ids: np.ndarray, of: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Entropy in bits of each text's tokens."""
    keys = np.sort((of << 32) | ids)
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    counts = np.diff(first, append=len(keys)).astype(float)
    weighed = np.bincount(keys[first] >> 32, counts * np.log2(counts), len(totals))
    some = np.maximum(totals, 1)
    return np.maximum(0, np.log2(some) - weighed / some)


def measures(texts: pa.Array, paths: tuple[str, ...], bands: dict[str, Band]) -> dict:
    """The fields of ``quality`` for a few megabytes of texts."""
    offsets, found = words.split(texts)
    codes, distinct = words.coded(found)
    n_words = np.diff(offsets)
    chars = words.per_text(pc.utf8_length(found).to_numpy(), offsets)
    repeated = _repeated_words(words.hashes(distinct)[codes], offsets)
    failed = (n_words < 20) | (100 * repeated > 30 * n_words)
    script = _scripts(texts)
    low, high, bytes_most, bits_least = np.array([bands.get(name, _NO_BAND) for name in script], float).reshape(-1, 4).T
    kept, shown, all_chars = ~failed, {}, []
    for i in np.flatnonzero([name not in bands for name in script]):
        text = texts[int(i)].as_py()
        kept[i] &= 100 * sum(len(m[0]) for m in _SAME_LETTER.finditer(text)) <= 30 * len(text)
    for path in paths:
        vocabulary = tokens.vocabulary(path)
        ids, starts = vocabulary.ids(distinct)
        own = np.concatenate([[0], np.cumsum(np.diff(starts)[codes])])[offsets]
        ids, totals = tokens.gather(ids, starts, codes), np.diff(own)
        some = np.maximum(totals, 1)
        fallback = np.isin(ids, vocabulary.byte_ids) if len(vocabulary.byte_ids) else np.zeros(len(ids), bool)
        one = {"chars_per_token": chars / some, "byte_share": words.per_text(fallback, own) / some,
               "token_bits": _spread(ids.astype(np.int64), words.owners(own), totals)}
        shown = shown or one
        all_chars.append(one["chars_per_token"])
        kept &= (one["chars_per_token"] >= low) & (one["chars_per_token"] <= high) & (one["byte_share"] <= bytes_most)
        kept &= one["token_bits"] >= bits_least * np.minimum(1, np.log2(some) / 9)
    return {"n_words": n_words, "word_chars": chars, "n_symbols": pc.count_substring_regex(texts, "[#*$%&|<>]"),
            "n_dup_lines": _duplicate_lines(texts), "n_repeat_words": repeated, "base_failed": failed,
            "script": script, **shown, "kept": kept,
            "all_chars_per_token": pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * len(paths), np.ravel(all_chars, "F"))}


def quality(text: Column, vocabularies: tuple[str, ...], bands: dict[str, Band] = BANDS) -> Column:
    """The measures of each text and the verdict ``kept`` by its script's band, as one struct.

    ``vocabularies`` are paths of vocabulary files; the shown measures are those of the first, and
    ``all_chars_per_token`` has one value for each.
    Texts under 20 words, or with over 30 % of their words in repeated runs of eight, fail before
    any vocabulary is asked. A null or empty text has no words and so is not kept. In a script without
    a band, a text passes unless over 30 % of it are runs of one letter.
    """
    def work(texts):
        return measures(texts, tuple(vocabularies), bands)

    # Spark would otherwise run the function once more for every filter on its result.
    return tables.text_function(work, _FIELDS, tokens.SLICE_BYTES).asNondeterministic()(text)


def _files(folder: str | None) -> tuple[str, ...]:
    folder = folder or os.environ["TOKENIZER_DIR"]
    return tuple(os.path.join(folder, name) for name in VOCABULARIES)


def usual_chars(measured: DataFrame) -> DataFrame:
    """The least characters per token that are usual in each language and script, one value a vocabulary.

    ``measured`` has ``lang`` and the fields of ``quality``. Copies count once, so that a text
    repeated many times does not set the norm. Languages with few texts have no row.
    """
    texts = measured.where("kept").select("lang", "script", "all_chars_per_token").distinct()

    def fence(i: int) -> Column:
        quartiles = F.percentile_approx(F.col("all_chars_per_token")[i], [0.25, 0.75])
        return quartiles[0] - FENCE * (quartiles[1] - quartiles[0])

    least = F.array(*map(fence, range(len(VOCABULARIES))))
    return texts.groupBy("lang", "script").agg(F.count("*").alias("texts"), least.alias("least")).where(
        F.col("texts") >= LEAST_TEXTS).select(F.col("lang").alias("of_lang"), F.col("script").alias("of_script"), "least")


def _judged(measured: DataFrame, usual: DataFrame) -> DataFrame:
    """``measured`` with ``kept`` narrowed to texts that are usual in their language."""
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & (F.col("script") == F.col("of_script"))
    enough = F.forall(F.arrays_zip("all_chars_per_token", "least"), lambda v: v["all_chars_per_token"] >= v["least"])
    return measured.join(F.broadcast(usual), same, "left").withColumn(
        "kept", F.col("kept") & F.coalesce(enough, F.lit(True))).drop("of_lang", "of_script", "least", "all_chars_per_token")


def keep_clean(docs: DataFrame, vocabulary_dir: str | None = None) -> DataFrame:
    """The rows of ``docs`` whose text passes, unchanged; repeated rows pass or fail together.

    The texts are measured twice, first for what is usual in each ``lang`` and then for the verdict,
    so that they need not be written out in between.
    """
    found = quality(docs["text"], _files(vocabulary_dir))
    measured = docs.select("lang", found.alias("found")).select("lang", "found.*")
    rows = docs.select(F.struct(*docs.columns).alias("doc"), "lang", found.alias("found")).select("doc", "lang", "found.*")
    return _judged(rows, usual_chars(measured)).where("kept").select("doc.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document, to see why a document was dropped."""
    docs = tables.documents(spark, tables_dir)
    found = quality(docs["text"], _files(None))
    measured = tables.stored(docs.select("doc_id", "lang", found.alias("found")).select("doc_id", "lang", "found.*"))
    return _judged(measured, usual_chars(measured)).drop("lang")
