"""Reference SQL for some crawl jobs, for comparing the Spark jobs with another engine.

Each file is plain SQL (DuckDB dialect) over views named like the tables
(``web_links``, ``page_urls``, ``link_changes``, ``edge_lines``); pruning
rounds and rank updates are unrolled as materialised CTEs.
"""

from __future__ import annotations

from importlib import resources

NAMES = ("prune_dangling", "prune_until_stable", "link_rank", "link_rank_textbook", "rank_edges_until_stable",
         "vertices", "dangling_nodes", "drop_nodes", "in_degree", "graph_summary", "degree_distribution",
         "duplicate_links", "resolve_page_urls", "clean_link_changes", "apply_link_changes",
         "late_change_report", "read_edges", "malformed_edge_lines")


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
