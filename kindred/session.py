"""Session helpers: the shared work folder and deterministic random draws.

Jobs that must cut lineage or keep streaming progress write under the folder the
cluster names in ``spark.checkpoint.dir``. On a cluster that setting is required;
only a local session without one gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, streaming progress and side outputs."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kindred-work-"))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the work root for one run of one job."""
    return os.path.join(work_root(spark), f"{purpose}-{uuid.uuid4().hex}")


_recorders: list[list[str]] = []


@contextmanager
def recorded_copies() -> Iterator[list[str]]:
    """Collect the folders that :func:`cut_lineage` writes inside the block, for :func:`remove_copies`."""
    made: list[str] = []
    _recorders.append(made)
    try:
        yield made
    finally:
        _recorders.pop()  # blocks end in reverse order; equal lists may be open


def remove_copies(spark: SparkSession, made: list[str]) -> None:
    """Delete written copies that nothing reads any more. ``made`` comes from :func:`recorded_copies` and is emptied."""
    jvm = spark.sparkContext._jvm
    while made:
        path = jvm.org.apache.hadoop.fs.Path(made.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def cut_lineage(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared work folder and continue from the copy.

    One job computes and writes the rows; the copy survives the loss of the
    executors that computed it, later scans read only the columns they need, and
    the plan that follows starts from the table instead of the whole lineage.
    """
    path = new_run_dir(df.sparkSession, purpose)
    for made in _recorders:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def uniform(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A repeatable uniform draw in [0, 1) per row, from a 64-bit hash of seed, purpose and keys.

    Unlike ``rand(seed)`` it does not depend on partitioning, so a recomputed
    partition (after an executor loss, say) draws the same values.
    """
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *cols)
    # Keep the low 53 bits: an exact double, uniform on [0, 2^53).
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)


_SHIPPED: set[str] = set()


def local_path(path: str) -> str | None:
    """The local file-system path of ``path`` (plain or ``file:`` URI); None for other schemes."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers of a local session (once per application).

    Jobs whose Python code runs on executors (grouped pandas functions, Arrow UDFs)
    call this first. In local mode the package is zipped into the work folder and
    added with ``addPyFile``. A cluster deployment ships the package itself (an
    installed package, or ``spark-submit --py-files``), so nothing is done there.
    """
    import shutil

    import kindred

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or not sc.master.startswith("local"):
        return
    base = local_path(work_root(spark)) or tempfile.mkdtemp(prefix="kindred-pyfiles-")
    target = os.path.join(base, f"pyfiles-{uuid.uuid4().hex}")
    os.makedirs(target, exist_ok=True)
    pkg_dir = os.path.dirname(os.path.abspath(kindred.__file__))
    archive = shutil.make_archive(os.path.join(target, "kindred"), "zip", os.path.dirname(pkg_dir), "kindred")
    sc.addPyFile(archive)
    _SHIPPED.add(app)
