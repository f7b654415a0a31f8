"""Tables derived from others, built once in an application and read again as long as their inputs stay the same."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import SparkSession

from shoplens.session import run_folder, state_root
from shoplens.sources import storage


def _state_of(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the names, sizes and times of all files under ``paths``."""
    jvm, files = spark.sparkContext._jvm, []
    for path in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(hpath, True)
        while found.hasNext():
            file = found.next()
            files.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha256("\n".join([*paths, *sorted(files)]).encode()).hexdigest()[:16]


def derived(spark: SparkSession, name: str, inputs: list[str], build: Callable[[str], None]) -> str:
    """The folder of a derived table; ``build`` writes it to the folder it is given, unless that was done before.

    A changed input gives another table, and so does another Spark application, whose code may differ. A build that
    stopped half-way is not used, and two builds at the same time don't disturb each other.
    """
    job = f"{name}-{spark.sparkContext.applicationId}-{_state_of(spark, inputs)}"
    done = f"{state_root(spark)}/{job}/done"
    for path in sorted(storage.read_markers(spark, done).values()):
        if storage.exists(spark, path):
            return path
    path = run_folder(spark, job)
    build(path)
    storage.write_marker(spark, f"{done}/{path.rsplit('/', 1)[1]}", path)
    return path
