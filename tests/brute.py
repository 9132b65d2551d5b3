"""Plain-Python versions of pruning and ranking, used as the expected answers."""

from collections import Counter


def prune(edges, rounds=10):
    """Edges (a list of pairs, repeats kept) after ``rounds`` rounds (None: until stable)."""
    cur = list(edges)
    k = 0
    while rounds is None or k < rounds:
        sources = {u for u, _ in cur}
        nxt = [(u, v) for u, v in cur if v in sources]
        k += 1
        if rounds is None and len(nxt) == len(cur):
            break
        cur = nxt
    return cur


def ranks(edges, iterations=10, damping=0.15, start=None):
    nodes = {u for u, _ in edges} | {v for _, v in edges}
    deg = Counter(u for u, _ in edges)
    r = {n: 1.0 for n in nodes} if start is None else dict(start)
    for _ in range(iterations):
        s = Counter()
        for u, v in edges:
            s[v] += r[u] / deg[u]
        r = {n: (1 - damping) + damping * s.get(n, 0.0) for n in nodes}
    return r


def split_edge_line(line):
    """(src, dst) or the malformed reason of an edge-list line."""
    fields = line.split("\t") if "\t" in line else line.split(" ")
    if len(fields) < 2:
        return None, "fields"
    if fields[0] == "" or fields[1] == "":
        return None, "empty"
    return (fields[0], fields[1]), None


NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_number(text):
    import math
    import re
    if text is None or not re.match(NUMBER, text):
        return None
    v = float(text)
    return v if math.isfinite(v) else None


def parse_state_line(line):
    """(node, rank, links) or None when malformed."""
    if "\t" not in line:
        return None
    head, links_text = line.split("\t", 1)
    if " " not in head:
        return None
    node, rank_text = head.split(" ", 1)
    if node == "":
        return None
    rank = parse_number(rank_text)
    if rank is None:
        return None
    return node, rank, [x for x in links_text.split("#") if x != ""]


def read_states(rows):
    """rows of (group, line) -> {group: {node: (rank, links)}} with the reading rules."""
    from collections import defaultdict
    lines = defaultdict(set)
    for group, line in rows:
        p = parse_state_line(line)
        if p is not None:
            lines[(group, p[0])].add((line, p[1], tuple(p[2])))
    out = defaultdict(dict)
    for (group, node), variants in lines.items():
        if len(variants) == 1:
            (_, rank, links), = variants
            out[group][node] = (rank, list(links))
    return out


def state_ranks(graph, iterations, damping):
    """Ranks of graph state {node: (rank, links)} after ``iterations`` updates."""
    from collections import Counter
    nodes = set(graph) | {v for _, links in graph.values() for v in links}
    r = {n: graph[n][0] if n in graph else 1.0 for n in nodes}
    for _ in range(iterations):
        s = Counter()
        for u, (_, links) in graph.items():
            for v in links:
                s[v] += r[u] / len(links)
        r = {n: (1 - damping) + damping * s.get(n, 0.0) for n in nodes}
    return r
