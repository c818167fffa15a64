"""Lineage cuts on shared storage.

When one intermediate result feeds two branches of a plan (for example the
per-turbine daily summary, which is both scored and aggregated into the fleet
baseline), Catalyst prunes each branch differently and the shared upstream work
would run twice. ``materialize`` writes the intermediate once to the cluster's
shared folder and continues from the written copy: a reliable checkpoint, which
also survives the loss of the executors that computed it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job outputs.

    This is ``spark.checkpoint.dir`` (or the context's checkpoint folder) when
    the session names one, else a folder inside the catalog's warehouse, which a
    cluster also keeps on shared storage.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_anemo_work"
    return path.rstrip("/")


#: Folders that ``materialize`` wrote in this process.
_STORED: list[str] = []


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, store it reliably and return a frame that reads the stored copy.

    The copy is written as Parquet into the shared folder in a single job. (An
    eager reliable ``Dataset.checkpoint`` would run the plan twice, once to
    count it and once to write the checkpoint, unless the data were cached.)
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/materialized/{uuid.uuid4().hex}"
    _STORED.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


def stored_copies() -> int:
    """How many copies ``materialize`` has stored in this process and not yet dropped."""
    return len(_STORED)


def drop_materialized(spark: SparkSession, since: int = 0, keep_last: int = 0) -> int:
    """Delete the copies that ``materialize`` stored in this process; returns how many there were.

    ``since``, an earlier ``stored_copies()``, spares older copies, and ``keep_last``
    the newest ones. Frames that still read a deleted copy fail afterwards, so a
    long-running session calls this once it has written or collected its results.
    """
    dropped, chosen = 0, _STORED[since : len(_STORED) - keep_last]
    del _STORED[since : len(_STORED) - keep_last]
    for stored in chosen:
        path = spark._jvm.org.apache.hadoop.fs.Path(stored)
        dropped += path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    return dropped
