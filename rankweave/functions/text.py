"""Column expressions for the text formats and messy fields.

All are built from ``pyspark.sql.functions`` so they run inside whole-stage
codegen; none needs a Python worker.

Formats:

* edge list: ``src<TAB>dst`` or ``src<SPACE>dst``; a line with a tab splits on
  tabs, otherwise on single U+0020 spaces; empty fields are kept, so a doubled
  blank gives an empty id;
* graph state: ``node<SPACE>rank<TAB>a#b#c``, nothing after the tab for a node
  without links;
* ranking: ``rank<TAB>node``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal or scientific number as written by the ranking jobs, e.g. 0.85, 1.0E-5, 2e3.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Characters the graph-state text cannot hold in an id: space, tab, '#', ',', '[', ']', line breaks.
STATE_UNSAFE_PATTERN = r"[ \t#,\[\]\r\n]"
# Leading or trailing white space, Unicode separators included.
WHITE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def edge_fields(line: Column) -> Column:
    """Fields of an edge-list line, trailing empty fields kept."""
    return F.when(line.contains("\t"), F.split(line, "\t", -1)).otherwise(F.split(line, " ", -1))


def edge_malformed_reason(fields: Column) -> Column:
    """'fields' for fewer than two fields, 'empty' for an empty first or second id, else null."""
    return (F.when(F.size(fields) < 2, F.lit("fields"))
            .when((F.get(fields, 0) == "") | (F.get(fields, 1) == ""), F.lit("empty")))


def parse_number(text: Column) -> Column:
    """The double a decimal or scientific text denotes, or null when the text is not
    such a number or is not finite."""
    value = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def number_text(value: Column) -> Column:
    """Text of a double that parses back to the same double."""
    return value.cast("string")


def _after_first(text: Column, sep: str) -> Column:
    """Text after the first ``sep`` (whole-string semantics: empty if ``sep`` ends it)."""
    return text.substr(F.instr(text, sep) + F.lit(len(sep)), F.length(text) + F.lit(1))


def state_line_parts(line: Column) -> dict[str, Column]:
    """Pieces of a graph-state line: ``node``, ``rank`` (null when malformed),
    ``links_text`` and ``has_tab``."""
    has_tab = line.contains("\t")
    head = F.substring_index(line, "\t", 1)
    links_text = F.when(has_tab, _after_first(line, "\t"))
    has_space = head.contains(" ")
    node = F.when(has_space, F.substring_index(head, " ", 1))
    rank_text = F.when(has_space, _after_first(head, " "))
    rank = F.when(has_tab & (node != ""), parse_number(rank_text))
    return {"has_tab": has_tab, "node": node, "rank": rank, "links_text": links_text}


def state_links(links_text: Column) -> Column:
    """Link targets of the text after the tab, in written order; empty elements dropped."""
    return F.array_remove(F.split(links_text, "#", -1), "")


def trim_white(text: Column) -> Column:
    return F.regexp_replace(text, WHITE_SPACE, "")


def url_host(url: Column) -> Column:
    """Host of a trimmed url: the text after the first '://' up to the next '/', '?'
    or the end, lower-cased (Unicode lower case); null without '://'."""
    return F.when(url.contains("://"), F.lower(F.regexp_extract(url, r"(?s)^.*?://([^/?]*)", 1)))


def url_key(trimmed: Column) -> Column:
    """The address key of a trimmed url: scheme and host lower-cased, the rest unchanged."""
    head = F.regexp_extract(trimmed, r"(?s)^(.*?://[^/?]*)", 1)
    return F.concat(F.lower(head), trimmed.substr(F.length(head) + F.lit(1), F.length(trimmed) + F.lit(1)))


def clean_action(action: Column) -> Column:
    """Trimmed, lower-cased change action."""
    return F.lower(trim_white(action))
