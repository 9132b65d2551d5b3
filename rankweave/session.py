"""Session helpers: building a session, shared storage for written tables, lineage cuts.

Iterative jobs (pruning rounds, rank updates) cut their lineage with reliable
checkpoints, so a lost executor only costs the current step. Checkpoints and
intermediate tables go under the folder named by ``spark.checkpoint.dir``;
that folder must be on storage every executor can reach.
"""

from __future__ import annotations

import threading
import uuid

from pyspark import StorageLevel

from pyspark.sql import DataFrame, Observation, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "rankweave",
                  extra: dict | None = None) -> SparkSession:
    """A session tuned for these jobs: AQE on, UTC, no UI.

    ``checkpoint_dir`` is applied only when the session has none yet.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder for checkpoints and written intermediate tables.

    Uses ``spark.checkpoint.dir``; where the session names none, a local master
    falls back to a folder inside the table warehouse, and a cluster is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and required:
            if not sc.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/rankweave-checkpoints"
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/rankweave-{name}-{uuid.uuid4().hex[:12]}"


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, which cuts its lineage.

    Each row is computed once; a checkpoint would compute the last stage twice.
    """
    path = fresh_dir(df.sparkSession, "cut")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


# Tables written by save_table in this process: name -> (folder, table). Only these are ever removed.
_OWN_TABLES: dict[str, tuple[str | None, DataFrame]] = {}
_SCOPES = threading.local()

_BUCKETABLE = {"bigint", "int", "smallint", "tinyint", "string", "date", "timestamp", "boolean",
               "double", "float"}


def save_table(df: DataFrame, name: str, bucket_by: str | tuple[str, ...] | None = None,
               repartition: bool = False, observe: dict | None = None, cache: bool = False,
               path: str | None = None) -> DataFrame:
    """Write ``df`` as a parquet table in the shared folder and return the table.

    With ``bucket_by`` the table is bucketed into ``spark.sql.shuffle.partitions``
    buckets on that column or columns. A bucketed scan reports hash partitioning on
    them, so later joins and aggregations on it run without an exchange, and
    the data is on reliable storage, unlike cached blocks. ``repartition``
    shuffles by the column first so each task writes one file. ``observe``
    maps names to aggregate columns computed during the write; their values
    are returned in ``table.observed`` without another pass. ``cache`` keeps
    the table in executor memory (spilling to disk), sorted within its buckets
    so that merge joins need not sort it again, for tables read many times; lost blocks are re-read from the written files, not recomputed.
    With ``path`` the files go to that new folder and stay there when the table is released.
    """
    spark = df.sparkSession
    n_parts = shuffle_partitions(spark)
    own, path = path is None, path or fresh_dir(spark, name)
    table = f"rankweave_{name}_{uuid.uuid4().hex[:12]}"
    keys = (bucket_by,) if isinstance(bucket_by, str) else bucket_by or ()
    if any(df.schema[k].dataType.simpleString() not in _BUCKETABLE for k in keys):
        keys = ()
    if keys and repartition:
        df = df.repartition(n_parts, *keys)
    obs = None
    if observe:
        obs = Observation(f"{name}_{uuid.uuid4().hex[:8]}")
        df = df.observe(obs, *[c.alias(k) for k, c in observe.items()])
    writer = df.write.mode("error").format("parquet").option("compression", "zstd").option("path", path)
    if keys:
        writer = writer.bucketBy(n_parts, *keys)
    writer.saveAsTable(table)
    out = spark.table(table)
    if cache:
        out = (out.sortWithinPartitions(*keys) if keys else out).persist(StorageLevel.MEMORY_AND_DISK)
    out.observed = obs.get if obs is not None else {}
    out.saved_table = table
    _OWN_TABLES[table] = (path if own else None, out)
    for scope in getattr(_SCOPES, "open", ()):
        scope.made.append(table)
    return out


def release(df: DataFrame | None) -> None:
    """Drop a table that ``save_table`` wrote in this run, and delete its folder.

    Anything else (a table passed in by a caller, a source table) is left alone.
    """
    if df is not None:
        _release(getattr(df, "saved_table", None))


def _release(name: str | None) -> None:
    path, table = _OWN_TABLES.pop(name, (None, None))
    if table is None:
        return
    spark = table.sparkSession
    if table.is_cached:
        table.unpersist()
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    if path is not None:
        p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


class scratch_tables:
    """Context manager that releases every table saved inside it, but for those passed to ``keep``.

    Only tables of the thread that opened it count, so jobs that run side by side don't touch each other's.
    """

    def __enter__(self):
        self.made, self.kept = [], set()
        _SCOPES.open = [*getattr(_SCOPES, "open", ()), self]
        return self

    def keep(self, df: DataFrame) -> DataFrame:
        """``df`` as a saved table that outlives the scope; it is written now unless it is one already."""
        if getattr(df, "saved_table", None) not in _OWN_TABLES:
            df = save_table(df, "result")
        self.kept.add(df.saved_table)
        return df

    def __exit__(self, *exc):
        _SCOPES.open = [scope for scope in _SCOPES.open if scope is not self]
        for name in self.made:
            if name not in self.kept:
                _release(name)
        return False


class static_plans:
    """Context manager that turns adaptive execution off while iterative steps run.

    The iterative plans join tables bucketed on the join key, so their
    partitioning is fixed by design and hubs are split off explicitly;
    re-planning each stage at run time only adds latency there.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.saved = None

    def __enter__(self):
        self.saved = self.spark.conf.get("spark.sql.adaptive.enabled", "true")
        self.spark.conf.set("spark.sql.adaptive.enabled", "false")
        return self

    def __exit__(self, *exc):
        self.spark.conf.set("spark.sql.adaptive.enabled", self.saved)
        return False
