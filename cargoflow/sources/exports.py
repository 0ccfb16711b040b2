"""Taking in the files of growing tables once each.

Tables arrive as folders of files, to which exports add. A job that keeps results
in the shared folder takes in the files that it has not seen yet: ``begin`` finds
them and names a folder for what follows from them, ``finish`` makes that folder
count. A run that stops in between leaves a folder that doesn't count, which
the next run replaces. If a file taken in before is gone or has changed, results
can't be continued, so a new series of folders begins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoflow.sources import storage
from cargoflow.sources.schemas import SCHEMAS
from cargoflow.sources.tables import read_files


@dataclass(frozen=True)
class Intake:
    """New files of each table, the folder for this run's results and those of the runs before, in order."""

    spark: SparkSession
    root: str
    name: str
    earlier: tuple[str, ...]
    new_files: tuple[tuple, ...]

    @property
    def folder(self) -> str:
        return f"{self.root}/{self.name}"

    def table(self, table: str) -> DataFrame:
        """The new rows of one table, with their order."""
        return read_files(self.spark, table, [f[1] for f in self.new_files if f[0] == table])

    def has(self, *tables: str) -> bool:
        return any(f[0] in tables for f in self.new_files)

    def stored(self, part: str, schema: str, since: int = 0, own: bool = False) -> DataFrame:
        """What earlier runs (from number ``since`` on), and with ``own`` this one, stored under ``part``."""
        folders = [f"{f}/{part}" for f in [*self.earlier[since:], *([self.folder] if own else [])]]
        folders = [f for f in folders if storage.path_exists(self.spark, f"{f}/_SUCCESS")]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def spanned(self, part: str, schema: str, rows: DataFrame, key: str, own: bool = False) -> DataFrame:
        """``stored`` rows within the range of keys that ``rows`` span, and those without a key.

        Keys that grow with time lie close together in each export's files, so the
        files of most other exports are skipped by their statistics.
        """
        stored = self.stored(part, schema, own=own)
        if not self.earlier:
            return stored
        low, high = rows.agg(F.min(key), F.max(key)).first()
        return stored.where(F.col(key).isNull() if low is None else F.col(key).isNull() | F.col(key).between(F.lit(low), F.lit(high)))

    def unseen(self, table: str, part: str, schema: str, key: str) -> DataFrame:
        """The new rows of a table whose key no earlier run stored under ``part``; NULL is a key like any other."""
        rows = self.table(table)
        if not self.earlier:
            return rows
        known = self.spanned(part, schema, rows, key).select(F.col(key).alias("_seen"))
        return rows.join(known, F.col(key).eqNullSafe(F.col("_seen")), "left_anti")


def finished(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders that count: the finished runs of the latest series, in order."""
    names = sorted(n for n in storage.file_names(spark, f"{root}/_finished") if n.replace("-", "").isdigit())
    return [n for n in names if n.split("-")[0] == names[-1].split("-")[0]]


def begin(spark: SparkSession, root: str, data_dir: str, *tables: str) -> Intake:
    """Find the files of ``tables`` that no finished run under ``root`` has taken in."""
    earlier = finished(spark, root)
    series = earlier[0].split("-")[0] if earlier else "000000"
    listed = storage.list_files(spark, data_dir, *tables)
    if earlier:
        taken = spark.read.schema(listed.schema).parquet(*(f"{root}/{n}/files" for n in earlier))
        if taken.join(listed, listed.columns, "left_anti").isEmpty():
            listed = listed.join(taken, listed.columns, "left_anti")
        else:
            series, earlier = f"{int(series) + 1:06d}", []
    return Intake(spark, root, f"{series}-{len(earlier):06d}", tuple(f"{root}/{n}" for n in earlier),
                  tuple(map(tuple, listed.orderBy("table", "path").collect())))


def finish(intake: Intake) -> None:
    """Let this run's folder count, all at once."""
    files = intake.spark.createDataFrame(list(intake.new_files), storage.FILES)
    files.coalesce(1).write.mode("overwrite").parquet(f"{intake.folder}/files")
    storage.write_marker(intake.spark, f"{intake.root}/_finished/{intake.name}")
