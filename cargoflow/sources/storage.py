"""Where stateful jobs keep their output, checkpoints and stream state.

Jobs store under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``). A session without one gets a fresh folder only
when it runs in local mode; on a cluster the setting is required, because a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import hashlib
import tempfile
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Optional runtime tag that separates the stored state of independent runs
# over the same input (for example repeated timing runs).
RUN_TAG_CONF = "cargoflow.run_id"
_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``. A session without it gets
    a fresh folder for its lifetime only when it runs in local mode.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder when running on a cluster")
        if sc.applicationId not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[sc.applicationId] = tempfile.mkdtemp(prefix="cargoflow-")
        root = _LOCAL_ROOTS[sc.applicationId]
    root = root.rstrip("/")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{root}/rdd")
    return root


def code_fingerprint() -> str:
    """A digest of this library's source, so stored results never outlive the code that made them."""
    global _FINGERPRINT
    if _FINGERPRINT is None:
        package = Path(__file__).resolve().parent.parent
        h = hashlib.sha1()
        for path in sorted(package.rglob("*.py")):
            h.update(str(path.relative_to(package)).encode())
            h.update(path.read_bytes())
        _FINGERPRINT = h.hexdigest()[:12]
    return _FINGERPRINT


_FINGERPRINT: str | None = None


FILES = "table string, path string, length long, modificationTime timestamp"


def list_files(spark: SparkSession, data_dir: str, *tables: str) -> DataFrame:
    """Path, size and time of the tables' files."""
    return reduce(DataFrame.union, (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{data_dir.rstrip('/')}/{t}.parquet")
        .select(F.lit(t).alias("table"), "path", "length", "modificationTime") for t in tables))


def input_version(spark: SparkSession, data_dir: str, *tables: str) -> str:
    """A digest of the paths, sizes and times of the tables' files: it changes when data are added or replaced."""
    files = list_files(spark, data_dir, *tables).drop("table")
    return str(files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()[:])


def job_folder(spark: SparkSession, job: str, *inputs: str, keeps_state: bool = False) -> str:
    """A stable folder for one job over one input, so reruns resume in place.

    Results are kept apart per version of the code that makes them. State
    (``keeps_state``) outlives changes of the code.
    """
    tag = spark.conf.get(RUN_TAG_CONF, "")
    version = "" if keeps_state else code_fingerprint()
    digest = hashlib.sha1("\x00".join([*inputs, tag, version]).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/cargoflow/{job}/{digest}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files in a folder; none if there is no such folder."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in fs.listStatus(hpath) if f.isFile()] if fs.exists(hpath) else []


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Atomically create a small file, used to mark finished work."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    tmp = jvm.org.apache.hadoop.fs.Path(path + ".inprogress")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode()))
    out.close()
    fs.rename(tmp, hpath)
