"""Session helpers: a local session for tests and shared storage locations.

Cluster jobs take their storage from the session: checkpoints go to
``spark.checkpoint.dir`` (read through the SparkContext) and written tables
to the catalog warehouse. Only when no checkpoint folder is configured (as in
local tests) is one derived under the warehouse directory.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def local_session(app: str = "riskframe", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the library assumes (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def _warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; set one under the warehouse only if none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{_warehouse(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def storage_root(spark: SparkSession) -> str:
    """Folder for fitted models and stream state: ``spark.riskframe.storage`` or the warehouse."""
    return spark.conf.get("spark.riskframe.storage", None) or f"{_warehouse(spark)}/_riskframe"


def fresh_path(spark: SparkSession, kind: str) -> str:
    """A new, unique folder name under the storage root for this run."""
    return f"{storage_root(spark)}/{kind}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (survives executor loss)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def side_by_side(spark: SparkSession, jobs: Mapping[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
    """The results of independent jobs that run at the same time.

    A job of many small steps leaves most of the cluster idle; others fill the gap.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        running = {name: pool.submit(inheritable_thread_target(spark)(job)) for name, job in jobs.items()}
        return {name: job.result() for name, job in running.items()}


def ship_package(spark: SparkSession) -> None:
    """Make functions of this package usable in Python workers (``mapInPandas``, ``applyInPandas``).

    The package is registered with Spark's function serializer by value, so
    the few helpers a task needs travel inside the task itself; executors need
    no installed copy and no file is written anywhere.
    """
    from pyspark import cloudpickle

    import riskframe

    if not getattr(riskframe, "_pickled_by_value", False):
        cloudpickle.register_pickle_by_value(riskframe)
        riskframe._pickled_by_value = True
