"""Which pages lead to which: reachability, strongly connected components, and the regions around the core."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import release, save_table, scratch_tables, static_plans
from .graph import valid_edges, vertices


def spread(labels: DataFrame, *links: DataFrame) -> DataFrame:
    """``node, label`` with the smallest label that leads to each node along any of ``links (src, dst)``, its own included.

    ``labels (node, label)`` has one row for every node; null labels spread nothing. Each step passes on only
    the labels that the step before changed, and is saved, so a lost executor costs one step.
    """
    state = save_table(labels.select("node", "label", F.col("label").isNotNull().alias("new")), "labels", bucket_by="node")
    with static_plans(labels.sparkSession):
        while True:
            senders = state.where("new").select(F.col("node").alias("src"), "label")
            sent = reduce(DataFrame.unionByName, [some.join(senders, "src") for some in links]).groupBy(
                F.col("dst").alias("node")).agg(F.min("label").alias("sent"))
            new = F.col("sent").isNotNull() & (F.col("label").isNull() | (F.col("sent") < F.col("label")))
            moved = state.select("node", "label").join(sent, "node", "left").select(
                "node", F.when(new, F.col("sent")).otherwise(F.col("label")).alias("label"), new.alias("new"))
            old, state = state, save_table(moved, "labels", bucket_by="node", observe={"new": F.sum(F.col("new").cast("int"))})
            release(old)
            if not state.observed.get("new"):
                return state.select("node", "label")


def _turned(links: DataFrame) -> DataFrame:
    return links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def _saved_links(links: DataFrame) -> DataFrame:
    return save_table(links, "reach_links", bucket_by="src", repartition=True, cache=True)


def _distinct_links(edges: DataFrame) -> DataFrame:
    return _saved_links(valid_edges(edges).where("src <> dst").distinct())


def components(edges: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """``node, component``: pages that can reach each other share the smallest id among them.

    The best linked page that leads to each page names it, and all pages of one name that lead back to its
    bearer are one component. What is left goes through the same again. By then the large core is gone, so
    pages without links in or out, which are components of their own, go first at little cost, round after round.
    ``links`` are the distinct links of ``edges``, if they are saved by source already.
    """
    with scratch_tables() as made:
        links = links or _distinct_links(edges)
        nodes, found = save_table(vertices(valid_edges(edges)), "nodes", bucket_by="node"), []
        while not links.isEmpty():
            forward = links
            if found:
                links = _without_ends(links)
                if links is None:
                    break
                forward = _saved_links(links)
            ways = links.select(F.explode(F.array(F.struct(F.col("src").alias("node"), F.lit(1).alias("out")),
                                                  F.struct(F.col("dst").alias("node"), F.lit(0).alias("out")))).alias("of")).select("of.*")
            degree = ways.groupBy("node").agg(F.sum("out").alias("out"), F.sum(1 - F.col("out")).alias("into"))
            first = degree.select("node", F.struct((-F.col("out") * F.col("into")).alias("rank"), F.col("node").alias("id")).alias("label"))
            names = save_table(spread(first, forward).select("node", F.col("label.id").alias("name")), "names", bucket_by="node")
            same = forward.join(names.select(F.col("node").alias("src"), F.col("name").alias("a")), "src").join(
                names.select(F.col("node").alias("dst"), F.col("name").alias("b")), "dst").where("a = b").select("src", "dst")
            back = _saved_links(_turned(same))
            start = names.select("node", F.when(F.col("node") == F.col("name"), F.col("name")).alias("label"))
            whole = save_table(spread(start, back).where("label is not null"), "components", bucket_by="node")
            done = whole.select("node")
            rest = forward.join(done.withColumnRenamed("node", "src"), "src", "left_anti").join(done.withColumnRenamed("node", "dst"), "dst", "left_anti")
            old, links = links, save_table(rest.select("src", "dst"), "left")
            for table in (back, *((old, forward) if found else ())):
                release(table)
            found.append(whole)
        named = nodes.withColumn("label", F.lit(None).cast(nodes.schema["node"].dataType))
        for whole in found:
            named = named.join(whole.withColumnRenamed("label", "more"), "node", "left").select("node", F.coalesce("label", "more").alias("label"))
        named = save_table(named.select("node", F.coalesce("label", "node").alias("label")), "named")
        ids = named.groupBy("label").agg(F.min("node").alias("component"))
        return made.keep(named.join(ids, "label").select("node", "component"))


def _without_ends(links: DataFrame) -> DataFrame | None:
    """The saved ``links`` left once no page lacks links in or out, round after round; None if there are none."""
    count = None
    while True:  # a link counts while its source has a link in and its target one out
        ends = links.select(F.col("dst").alias("src")).distinct(), links.select(F.col("src").alias("dst")).distinct()
        left = links.join(ends[0], "src", "left_semi").join(ends[1], "dst", "left_semi")
        left = save_table(left.select("src", "dst"), "left", observe={"n": F.count(F.lit(1))})
        release(links)
        links, before, count = left, count, left.observed.get("n") or 0
        if not count:
            return None
        if count == before:
            return links


def regions(edges: DataFrame) -> DataFrame:
    """``node, component, pages, region``: each page's component, its size, and where it lies around the largest one.

    ``core`` is the largest component (of several, the one with the smallest id). ``in`` leads to it and ``out`` is
    reached from it; a ``tube`` leads from in to out past it, a ``tendril`` is joined to it in some other way, and
    the rest is ``apart``.
    """
    with scratch_tables() as made:
        forward = _distinct_links(edges)
        found = components(edges, forward)
        sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("pages"))
        core = sizes.orderBy(F.desc("pages"), "component").first()
        sized = save_table(found.join(sizes, "component").select("node", "component", "pages"), "sized", bucket_by="node")
        if core is None:
            return made.keep(sized.withColumn("region", F.lit("core")))
        back = _saved_links(_turned(forward))

        def reached(start: DataFrame, name: str, *ways: DataFrame) -> DataFrame:
            """All pages, with ``name`` true for those that the pages of ``start`` lead to, themselves included."""
            marked = sized.select("node").join(start.select("node", F.lit(1).alias("label")), "node", "left")
            return save_table(spread(marked, *ways).select("node", F.col("label").isNotNull().alias(name)), name, bucket_by="node")

        inside = sized.where(F.col("component") == F.lit(core["component"]))
        out, into = reached(inside, "out", forward), reached(inside, "into", back)
        after, before = reached(into.where("into"), "after", forward), reached(out.where("out"), "before", back)
        joined = reached(inside, "joined", forward, back)
        all_ = sized
        for table in (out, into, after, before, joined):
            all_ = all_.join(table, "node")
        region = (F.when(F.col("component") == F.lit(core["component"]), "core").when(F.col("into"), "in").when(F.col("out"), "out")
                  .when(F.col("after") & F.col("before"), "tube").when(F.col("joined"), "tendril").otherwise("apart"))
        return made.keep(all_.select("node", "component", "pages", region.alias("region")))
