"""Plan shape: one exchange per rank update, pushdown to the scan, no Python."""

import re

import pytest
from small_tables import edges_df
from rankweave.operators import graph as G
from rankweave.operators import rank as R
from rankweave.operators import snapshots
from rankweave.plans import crawl, state_files
from rankweave.plans.walk import walk_step
from rankweave.session import save_table


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_exchange_per_update(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        edges = [(f"n{i}", f"n{(i * 7 + 3) % 50}") for i in range(50)] + [(f"n{i}", f"n{(i + 1) % 50}") for i in range(50)]
        graph = R.rank_graph(G.edge_pairs(edges_df(spark, edges)))
        one = R.rank_step(graph, graph.initial_ranks(), 0.15)
        assert plan_text(one).count("Exchange") == 1
        two = R.rank_step(graph, one, 0.15)
        assert plan_text(two).count("Exchange") == 2
        assert "Python" not in plan_text(two)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_pruning_round_shuffles_only_sources(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        edges = [(f"n{i}", f"n{(i * 3) % 40}") for i in range(40)]
        index = G.TargetIndex(G.prepare_links(edges_df(spark, edges)))
        sets = G.source_sets(index, last_round=1, rounds_per_save=1)
        _, s0, _ = next(sets)
        plan = plan_text(G._sources(index.with_targets_in(s0)))
        assert plan.count("Exchange") == 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_scan_reads_only_needed_columns(spark, data_dir):
    links = spark.read.parquet(f"{data_dir}/sf0.001/web_links.parquet")
    plan = plan_text(G.edge_pairs(links))
    assert "ReadSchema: struct<src:bigint,dst:bigint>" in plan
    assert "IsNotNull(dst)" in plan


def test_no_task_counts_pages_and_link_pairs_together(spark, data_dir):
    plan = plan_text(crawl.graph_summary(spark, f"{data_dir}/sf0.001"))
    for stage in plan.split("Exchange"):
        assert len(set(re.findall(r"HashAggregate\(keys=\[(\w+)", stage))) <= 1


def test_walk_step_shuffles_only_walkers(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        links = spark.createDataFrame([(i, 0, (i + 1) % 20, 1) for i in range(20)], "src long, idx long, dst long, dst_deg long")
        index = save_table(links, "walk_index", bucket_by=("src", "idx"), repartition=True)
        walkers = spark.createDataFrame([(i, 1, 1) for i in range(20)], "node long, deg long, w int")
        step = walk_step(walkers, index, 1.0, 1)
        assert plan_text(step).count("Exchange") == 1
        assert sorted(r["node"] for r in step.collect()) == list(range(20))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("job", [state_files.iterate_state_files, state_files.resume_stopped_run])
def test_saved_state_is_parsed_once_for_all_iterations(spark, monkeypatch, data_dir, job):
    plans, write = [], state_files._write_state

    def written(lines, *args, **kwargs):
        plans.append(plan_text(lines))
        write(lines, *args, **kwargs)

    monkeypatch.setattr(state_files, "_write_state", written)
    job(spark, f"{data_dir}/sf0.001")
    assert plans
    assert not any(re.search(r"\bline#", plan) for plan in plans)


def test_ranks_of_all_days_are_not_saved_in_every_update(spark, monkeypatch):
    names, save = [], snapshots.save_table

    def saved(df, name, **kwargs):
        names.append(name)
        return save(df, name, **kwargs)

    monkeypatch.setattr(snapshots, "save_table", saved)
    links = spark.createDataFrame([(i, (i * k + 1) % 40, k % 3) for i in range(40) for k in (1, 3, 7)], "src long, dst long, since int")
    found = snapshots.snapshot_ranks(links, 3, 10, 0.15)
    assert names.count("snapshot_ranks") == 2
    assert {r["snapshot"] for r in found.select("snapshot").distinct().collect()} == {0, 1, 2}


def test_best_pages_of_each_damping_are_found_without_sorting_all(spark, data_dir):
    plan = plan_text(crawl.damping_sweep(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" not in plan
    assert plan.count("TakeOrderedAndProject") == 10
