"""Session helpers: where jobs keep durable intermediate output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    A local session without one gets a folder of its own (tests and laptops); a cluster
    session without one is refused, because a machine-local folder would not survive the
    loss of the executor that wrote it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running ahuflow jobs")
        root = tempfile.mkdtemp(prefix="ahuflow-checkpoints-")
        try:
            spark.conf.set("spark.checkpoint.dir", root)
        except Exception:
            # Some deployments refuse runtime changes of core settings; the context's
            # checkpoint folder below still records the choice for later calls.
            pass
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def durable(df: DataFrame) -> DataFrame:
    """``df`` computed once and checkpointed to the shared checkpoint folder.

    A reliable checkpoint of an uncached frame computes it twice, once to count and once
    to write the files; caching it first lets the write read the computed rows.  The cache
    is dropped once the files exist (a cache the caller made is left alone): the returned
    frame reads only from them, so its lineage is cut and it survives the loss of the
    executors that computed it.  The frame's partitioning is kept, so joins on its
    partition keys need no new exchange.
    """
    checkpoint_root(df.sparkSession)
    owned = not df.is_cached
    cached = df.persist(StorageLevel.MEMORY_AND_DISK) if owned else df
    out = cached.checkpoint(eager=True)
    if owned:
        cached.unpersist()
    return out


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A unique, not yet existing path below the checkpoint root for one run of one job.

    Writers create it; nothing else ever writes there, so a job never overwrites or
    removes output it did not make.
    """
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/ahuflow/{name}/{uuid.uuid4().hex}"


def ship_by_value(module_name: str) -> None:
    """Serialise a module's functions into task closures by value.

    Functions that run inside tasks then need no copy of this package on the executors'
    Python path.  Deployments that ship the package (``--py-files``) are unaffected.
    """
    import sys

    from pyspark import cloudpickle

    module = sys.modules[module_name]
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass
