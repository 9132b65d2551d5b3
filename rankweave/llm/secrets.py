"""Secret scan that links the parts of a credential.

Some strings give a secret away by themselves: a value assigned to ``password``, a cloud access
identifier, a long hex run. Others, such as a random-looking string, a UUID, a user name or an
address, are harmless alone. These weak candidates are reported only where the parts that complete a
credential lie within ``reach`` characters of them in the same text.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankweave.llm import tables

REACH = 300

# Kinds in the order in which spans with the same start are listed.
_STRONG = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 16),
}
_LOGIN = r"://([^\x00-\x20/:@]+):([^\x00-\x20/@]+)@"  # user and password in a URL
_HOST = r"[\w.-]+(?::\d+)?[\w./-]*"
_URL = re.compile(rf"{_LOGIN}({_HOST})", re.ASCII)
# Kind, pattern and the group that is the span. Of overlapping spans of one kind the first pattern's counts.
_WEAK = [
    ("key", _URL, 2),
    ("key", re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])"
                       r"[A-Za-z0-9+/_-]{24,}"), 0),
    ("key", re.compile(r"(?<![A-Za-z0-9_-])[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}(?![A-Za-z0-9_-])"), 0),
    ("key", re.compile(r"(?<![A-Za-z0-9+/_-])(?=[a-z_]*[0-9])(?=[0-9_]*[a-z])[a-z0-9_]{24,}+(?![A-Z+/-])"), 0),
    ("user", _URL, 1),
    ("user", re.compile(r"""\b(?:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[\w.@+-]{3,}""",
                        re.ASCII | re.IGNORECASE), 0),
    ("endpoint", _URL, 3),
    ("endpoint", re.compile(rf"\b(?:[a-z][a-z0-9+]{{0,40}}(?!{_LOGIN})://[\w.-]+(?::\d+)?|(?:\d{{1,3}}\.){{3}}\d{{1,3}}:\d+)[\w./-]*",
                            re.ASCII), 0),
]
KINDS = (*_STRONG, "key", "user", "endpoint")
_IDENTIFIES, _PROVES = {"access", "user"}, {"assign", "hex", "key"}

# A text without any of these has no identifier or secret worth linking.
_ANY = (rf"AKIA[A-Z0-9]{{14}}|[0-9a-f]{{16}}|[A-Za-z0-9+/_-]{{24}}|{_LOGIN}"
        r"|(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]{12}")


def _near(spans: list[tuple], others: list[tuple], reach: int) -> np.ndarray:
    """Which spans have one of ``others`` within ``reach``; both lists in order of their starts."""
    if not spans or not others:
        return np.zeros(len(spans), bool)
    starts = np.array([s[0] for s in others])
    ends = np.maximum.accumulate([s[1] for s in others])
    before = np.searchsorted(starts, [s[1] + reach for s in spans], side="right")
    return (before > 0) & (ends[np.maximum(before, 1) - 1] >= np.array([s[0] for s in spans]) - reach)


def credential_spans(text: str, reach: int = REACH) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every reported span in code points, by start and kind."""
    found = [(m.start(), m.end(), kind) for kind, (pattern, group, least) in _STRONG.items()
             for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    strong = sorted(found)
    for kind, pattern, group in _WEAK:
        spans = [(*m.span(group), kind) for m in pattern.finditer(text)]
        inside = _near(spans, sorted(strong + [s for s in found[len(strong):] if s[2] == kind]), -1)
        found += [s for s, taken in zip(spans, inside) if not taken]
    found.sort(key=lambda s: (s[0], KINDS.index(s[2])))
    identifiers = [s for s in found if s[2] in _IDENTIFIES]
    proofs = [s for s in found if s[2] in _PROVES]
    by_identifier, by_proof = _near(found, identifiers, reach), _near(found, proofs, reach)
    completed = {"key": by_identifier, "user": by_proof, "endpoint": by_identifier & by_proof}
    return [s for i, s in enumerate(found) if s[2] in _STRONG or completed[s[2]][i]]


def _spans_of(texts: pa.Array, reach: int) -> list[list[tuple[int, int, str]]]:
    worth = pc.match_substring_regex(texts, _ANY).to_pylist()
    return [credential_spans(text, reach) if some else [] for text, some in zip(texts.to_pylist(), worth)]


def credentials(text: Column, reach: int = REACH) -> Column:
    """All reported spans of a text as ``array<struct<start, end, kind>>``; null and empty texts have none."""
    kind = "array<struct<start:long,end:long,kind:string>>"

    def work(texts):
        return pa.array([[dict(zip(("start", "end", "kind"), s)) for s in spans] for spans in _spans_of(texts, reach)],
                        pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])))

    return tables.text_function(work, kind)(text)


def _masked(text: str, spans: list[tuple[int, int, str]]) -> str:
    parts, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def mask_credentials(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """``docs`` with every reported span replaced by its kind in brackets.

    All rows and columns stay; ``n_chars``, if there, follows a changed text. Null texts stay null.
    """
    def work(texts):
        return pa.array([_masked(text, spans) if spans else text
                         for text, spans in zip(texts.to_pylist(), _spans_of(texts, reach))], pa.string())

    # The cleaned text goes through a column of its own, so that the function runs once a row.
    own = "_".join(["masked", *docs.columns])
    masked = docs.withColumn(own, F.when(docs["text"].isNotNull(), tables.text_function(work, "string")(docs["text"])))
    changed = {"text": F.col(own)}
    if "n_chars" in docs.columns:
        length = F.length(own).cast(docs.schema["n_chars"].dataType)
        changed["n_chars"] = F.when(F.col(own) != F.col("text"), length).otherwise(F.col("n_chars"))
    return masked.withColumns(changed).select(docs.columns)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document by kind, and where they stand."""
    docs = tables.documents(spark, tables_dir)
    spans = docs.select("doc_id", credentials(docs["text"]).alias("found"))

    def listed(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    strong = of(*_STRONG)
    return spans.select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(strong), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
