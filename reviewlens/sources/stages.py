"""Stage tables: the hand-over points between jobs.

Each job run has its own run folder under a shared root taken from the session
(``spark.reviewlens.stageDir``, else ``spark.checkpoint.dir``).  A run may have a name.  A later
start of the same name, for example after a stop, uses every finished stage table again and
computes only the rest.

A stage table is finished when it holds a commit marker, an empty file that is made after the
table is written and whose name tells which start of the run wrote it.  Nothing is ever deleted:
a table without a marker is left as it is, and the next start writes beside it, never over it.
Reading a stage back also cuts the lineage, so a lost executor only recomputes from the
last committed stage.
"""

from __future__ import annotations

import re
import time
import uuid
from functools import cached_property
from itertools import count

from pyspark.sql import DataFrame, SparkSession

ROOT_KEYS = ("spark.reviewlens.stageDir", "spark.checkpoint.dir")
COMMITTED = "_committed-"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session for stage tables and checkpoints.

    On a local master with nothing configured, a fresh folder is made and set as the
    checkpoint folder (there is no other machine to share with); on a cluster the setting
    is required.
    """
    for key in ROOT_KEYS:
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        import tempfile
        local = tempfile.mkdtemp(prefix="reviewlens-")
        spark.sparkContext.setCheckpointDir(local)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "No shared folder configured: set spark.checkpoint.dir (or spark.reviewlens.stageDir) "
        "to a location every executor can reach.")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure reliable ``checkpoint()`` has a folder (see ``shared_root``)."""
    if not spark.sparkContext.getCheckpointDir():
        root = shared_root(spark)
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(f"{root}/checkpoints")


def saved(df: DataFrame) -> DataFrame:
    """The rows, written as a table below the shared folder and read back.

    Loops use it in place of ``checkpoint()``, which also cuts the lineage but keeps the planner's
    estimate of the size; that estimate multiplies with every join and outgrows memory in a long loop.
    """
    folder = f"{shared_root(df.sparkSession)}/reviewlens-tables/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


class StageStore:
    """Writes and reads back the stage tables of one job run."""

    def __init__(self, spark: SparkSession, run_dir: str):
        self.spark = spark
        self.run_dir = run_dir.rstrip("/")

    @classmethod
    def new_run(cls, spark: SparkSession, job: str) -> "StageStore":
        stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
        return cls(spark, f"{shared_root(spark)}/reviewlens-runs/{job}-{stamp}-{uuid.uuid4().hex[:8]}")

    @classmethod
    def named_run(cls, spark: SparkSession, job: str, run: str) -> "StageStore":
        """The run called ``run``, new or taken up again; one name stands for one set of inputs."""
        if not re.fullmatch(r"\w[\w.-]*", run):
            raise ValueError(f"not a run name: {run!r}")
        return cls(spark, f"{shared_root(spark)}/reviewlens-runs/{job}/{run}")

    @cached_property
    def start(self) -> int:
        """Which start of the run this is, from 1; the number is taken when the start first writes a stage."""
        for number in count(1):
            fs, path = _fs(self.spark, f"{self.run_dir}/_starts/{number}")
            if fs.createNewFile(path):
                return number

    def path(self, name: str) -> str:
        return f"{self.run_dir}/{name}"

    def _committed(self, name: str) -> tuple[str, int] | None:
        """Folder of the finished stage, and the start that wrote it."""
        base = self.path(name)
        for attempt in count():
            candidate = base if attempt == 0 else f"{base}.attempt{attempt}"
            if not path_exists(self.spark, candidate):
                return None
            fs, path = _fs(self.spark, f"{candidate}/{COMMITTED}*")
            markers = fs.globStatus(path)
            if markers:
                return candidate, int(markers[0].getPath().getName()[len(COMMITTED):])

    def _free_slot(self, name: str) -> str:
        base = self.path(name)
        attempt = 0
        while True:
            candidate = base if attempt == 0 else f"{base}.attempt{attempt}"
            if not path_exists(self.spark, candidate):
                return candidate
            attempt += 1

    def location(self, name: str) -> str | None:
        """Folder of the committed stage ``name``, or None if not yet written."""
        done = self._committed(name)
        return done and done[0]

    def names(self, prefix: str) -> list[str]:
        """Committed stages whose names start with ``prefix``, sorted."""
        fs, pattern = _fs(self.spark, f"{self.path(prefix)}*")
        found = {re.sub(r"\.attempt\d+$", "", s.getPath().getName()) for s in fs.globStatus(pattern) or []}
        return [name for name in sorted(found) if self.location(name)]

    def written_by(self, name: str) -> int | None:
        """The start of the run that finished stage ``name``."""
        done = self._committed(name)
        return done and done[1]

    def commit(self, name: str, write) -> str:
        """Run ``write(path)`` unless stage ``name`` is already committed; return its folder."""
        done = self.location(name)
        if done is None:
            done, start = self._free_slot(name), self.start
            write(done)
            fs, marker = _fs(self.spark, f"{done}/{COMMITTED}{start}")
            fs.createNewFile(marker)
        return done

    def parquet(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as Snappy Parquet once per run and return the table read back."""
        def write(path):
            writer = df.write.mode("errorifexists").option("compression", "snappy")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(path)
        return self.spark.read.parquet(self.commit(name, write))

    def text(self, name: str, df: DataFrame, compression: str | None = None,
             partition_by: list[str] | None = None) -> str:
        """Write a frame with one string column (plus partition columns) as text lines."""
        def write(path):
            writer = df.write.mode("errorifexists")
            if compression:
                writer = writer.option("compression", compression)
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.text(path)
        return self.commit(name, write)

    def json(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as JSON lines, one record per line."""
        def write(path):
            writer = df.write.mode("errorifexists")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.json(path)
        return self.commit(name, write)
