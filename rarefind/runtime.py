"""Spark session setup, shared scratch storage, and job execution helpers."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from pathlib import Path
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Over TCP, a delayed ACK can stall a Python task for 40 ms.
    "spark.python.unix.domain.socket.enabled": "true",
}
MAX_BROADCAST_BYTES = 64 * 1024**2
BYTES_PER_BROADCAST_ROW = 64
MAX_CONCURRENT_JOBS = 8

_setup_lock = threading.Lock()
_previous_settings: WeakKeyDictionary[SparkSession, dict[str, list[str]]] = (
    WeakKeyDictionary()
)


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured with ``SESSION_DEFAULTS`` and any ``conf`` overrides."""
    builder = SparkSession.builder.appName("rarefind")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


@contextmanager
def override_session_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config, restoring it once the last override in any thread exits."""
    with _setup_lock:
        previous_values = _previous_settings.setdefault(spark, {}).setdefault(name, [])
        previous_values.append(spark.conf.get(name))
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _setup_lock:
            spark.conf.set(name, previous_values.pop())


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    A single-machine session without that setting gets a temporary folder, removed on exit.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get("spark.checkpoint.dir", None)
            sc.setCheckpointDir(configured_dir or _create_local_shared_dir(sc.master))
        return sc.getCheckpointDir()


def _create_local_shared_dir(master: str) -> str:
    if not master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="rarefind-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def fits_broadcast(rows: DataFrame) -> bool:
    """Scan a DataFrame and return whether its estimated size is within the broadcast limit."""
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + BYTES_PER_BROADCAST_ROW
    return rows.agg(F.zeroifnull(F.sum(row_bytes))).first()[0] <= MAX_BROADCAST_BYTES


def broadcast_if_fits(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough. Scans ``df``, so it should be cheap to read."""
    return F.broadcast(df) if fits_broadcast(df) else df


def materialize_and_broadcast_if_fits(rows: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it is small enough.

    Adaptive query execution (AQE) would make the same choice, but only after needlessly shuffling
    the other side. Larger inputs fall back to a shuffle join, where AQE splits skewed partitions.
    """
    return broadcast_if_fits(materialize(rows))


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to Python workers so they can import it without installing it.

    The archive is written under the directory Spark serves to executors. If the package was
    imported from an archive, it was already shipped with ``--py-files`` and this is a no-op.
    """
    package_dir = Path(__file__).parent
    archive_path = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"{package_dir.name}.zip"
    )
    with _setup_lock:
        if archive_path.exists() or not package_dir.is_dir():
            return
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "w") as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        spark.sparkContext.addPyFile(str(archive_path))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def to_arrow_table(rows: Iterable[Sequence[Any]], schema: StructType) -> pa.Table:
    """Convert row tuples to an Arrow table matching the given Spark schema."""
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    return pa.table([list(column) for column in columns], to_arrow_schema(schema))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a local relation, e.g. of fitted statistics or settings, readable without a job."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(to_arrow_table(rows, struct_type), struct_type)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
