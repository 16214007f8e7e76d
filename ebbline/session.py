"""Spark session setup, checkpointing and concurrent job submission."""

from __future__ import annotations

import atexit
import math
import re
import shutil
import sys
import tempfile
import threading
from collections import Counter
from collections.abc import Callable, Hashable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ebbline.errors import ConfigurationError

Name = TypeVar("Name", bound=Hashable)
Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
BROADCAST_LIMIT_KEY = "spark.sql.autoBroadcastJoinThreshold"

# Options that can only be set before a session starts. Sizing and tuning are left to the caller.
STARTUP_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Whole-stage codegen over dozens of columns generates a method too long for the JVM to JIT-compile. This limit
# makes Spark split such a stage instead.
WIDE_ROW_OPTIONS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# Rows are over ten times larger in memory than in Parquet, so tasks sized by file size alone would spill.
ROWS_PER_TASK = 400_000
# Approximate compressed size of a narrow row. Spark coalesces shuffle partitions by their compressed size.
_SHUFFLED_ROW_BYTES = 12

_checkpoint_dir_lock = threading.Lock()
_options_lock = threading.Lock()
_option_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def build_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session on the master set by ``spark-submit``, applying any extra options."""
    builder = SparkSession.builder.appName("ebbline")
    return builder.config(map={**STARTUP_OPTIONS, **(options or {})}).getOrCreate()


def build_local_session(
    cores: int, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session sized for a single machine."""
    local_options = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": "12g",
        BROADCAST_LIMIT_KEY: "32m",
    }
    return build_session({**local_options, **(options or {})})


@contextmanager
def default_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for session options that are not already set.

    Options are reference-counted: when contexts overlap, in any thread, the first value applies until the last exits.
    """
    with _options_lock:
        managed_keys = [
            key
            for key in options
            if _option_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            if not _option_ref_counts[spark, key]:
                spark.conf.set(key, options[key])
            _option_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _options_lock:
            for key in managed_keys:
                _option_ref_counts[spark, key] -= 1
                if not _option_ref_counts[spark, key]:
                    del _option_ref_counts[spark, key]
                    spark.conf.unset(key)


def bounded_task_options(spark: SparkSession, rows: int) -> dict[str, str]:
    """Return options that cap scan and shuffle tasks at roughly ``ROWS_PER_TASK`` rows, given a total row count."""
    default_partitions = {
        "spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": get_shuffle_partitions(
            spark
        ),
    }
    num_tasks = math.ceil(rows / ROWS_PER_TASK)
    options = {
        key: str(num_tasks)
        for key, default in default_partitions.items()
        if num_tasks > default
    }
    if options:
        options["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = str(
            ROWS_PER_TASK * _SHUFFLED_ROW_BYTES
        )
    return options


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, which is shared by all executors.

    The option may only be unset in local mode, which falls back to a temporary directory that is removed
    on process exit.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                spark.conf.get(CHECKPOINT_DIR_KEY, None)
                or _create_local_checkpoint_dir(sc.master)
            )
        return sc.getCheckpointDir()


def _create_local_checkpoint_dir(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise ConfigurationError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that the whole cluster shares."
        )
    temp_dir = tempfile.mkdtemp(prefix="ebbline-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if it is disabled."""
    size, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(BROADCAST_LIMIT_KEY).strip().lower()
    ).groups()
    return int(size) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result can be reused even after executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def repartition_across_cores(rows: DataFrame) -> DataFrame:
    """Repartition a file-backed DataFrame for compute-heavy work if it has fewer input files than cores."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores) if len(rows.inputFiles()) < cores else rows


def run_concurrently(
    spark: SparkSession, jobs: Mapping[Name, Callable[[], Result]], max_workers: int = 8
) -> dict[Name, Result]:
    """Run independent Spark jobs in a thread pool to improve core utilisation, and return their results by name."""
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
        return {name: future.result() for name, future in futures.items()}


def register_pickle_by_value(module_name: str) -> None:
    """Register a module to be pickled by value so executors do not need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
