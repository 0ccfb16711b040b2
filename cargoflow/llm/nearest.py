"""Exact search for the highest inner products, by a Voronoi join.

Data are divided into cells around pivots, queries into groups around some of
them. Each cell is summarised by the few vectors that lie farthest in its pivot's direction, each
group by how far its queries reach along and across its own pivot's direction. From
these summaries follows a score that the k-th best answer of every query in a group
reaches at least. A vector is sent to a group only if it can reach that score
with one of its queries. Groups are solved in parts of bounded size, and the parts'
best answers are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargoflow.llm.texts import share_code
from cargoflow.sources.storage import checkpoint_root

#: Fewest pivots. Their number grows with the cube root of the data, so that all pairs of pivots stay few.
PIVOTS = 32
#: Queries a group is formed for, and most queries and data vectors compared in one task.
QUERIES_PER_GROUP, QUERY_PART, DATA_PART = 256, 20_000, 20_000


def whole_numbers(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null for a vector with a null or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows, filled up with zeros."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(array.offsets.to_numpy())
    out = np.zeros((len(array), width))
    out[np.arange(width) < lengths[:, None]] = array.flatten().to_numpy()
    return out


def _best(k: int, width: int):
    """The k best data vectors for each query of one part, ties to the smaller id."""

    def compare(queries: pa.Table, data: pa.Table) -> pa.Table:
        query_ids, ids = queries["id"].to_numpy(), data["id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        ids = ids[order]
        a, b = _matrix(queries["vector"], width), _matrix(data["vector"], width)[order].T
        found = []
        step = max(1, 4_000_000 // max(1, len(ids)))
        for at in range(0, len(query_ids), step):
            own = query_ids[at:at + step, None]
            score = a[at:at + step] @ b
            score[ids == own] = -np.inf
            last = min(k, len(ids))
            kth = -np.partition(-score, last - 1, axis=1)[:, last - 1:last] if last else score[:, :0]
            for i, (row, least) in enumerate(zip(score, kth, strict=True)):
                above, equal = np.flatnonzero(row > least), np.flatnonzero(row == least)
                chosen = np.concatenate([above, equal[:last - len(above)]])
                chosen = chosen[row[chosen] > -np.inf]
                found.append((np.full(len(chosen), own[i, 0]), ids[chosen], row[chosen]))
        columns = [np.concatenate(c) if found else np.zeros(0) for c in (zip(*found) if found else ((), (), ()))]
        return pa.table({n: np.asarray(c, np.int64) for n, c in zip(("query_id", "vec_id", "score"), columns, strict=True)})

    return compare


def _place(df: DataFrame, pivots: np.ndarray, directions: np.ndarray) -> DataFrame:
    """Add the nearest pivot (``cell``) and the product with it, the nearest of the groups' pivots (``home``),
    and the vector's length ``along`` and ``across`` that one's direction."""
    width = pivots.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4_096):
                part = batch.slice(at, 4_096)
                x = _matrix(part.column("vector"), width)
                products = x @ pivots.T
                far = (pivots**2).sum(1) - 2 * products
                cell, home = far.argmin(1), far[:, :len(directions)].argmin(1)
                along = (x * directions[home]).sum(1)
                across = np.sqrt(np.maximum(0, (x**2).sum(1) - along**2))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *map(pa.array, (cell, products[np.arange(len(x)), cell], home, along, across))],
                    [*part.schema.names, "cell", "product", "home", "along", "across"])

    return df.mapInArrow(run, "id long, vector array<double>, is_query boolean, cell long, product double, home long, along double, across double")


class Groups:
    """Groups of queries: their pivots' directions, and how far their queries reach along (``low`` to ``high``) and across these."""

    def __init__(self, rows: list, directions: np.ndarray):
        self.homes = np.array([r.home for r in rows], np.int64)
        self.directions = directions[self.homes]
        self.low, self.high, self.across = (np.array([r[c] for r in rows], float) for c in ("low", "high", "across"))
        self.least = np.full(len(rows), -np.inf)

    def products(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest product that each vector can have with a query of each group."""
        along = x @ self.directions.T
        side = np.sqrt(np.maximum(0, (x**2).sum(1)[:, None] - along**2)) * self.across
        one, other = along * self.low, along * self.high
        # Wider by more than rounding can amount to.
        side += 1e-9 * (1 + np.abs(one) + np.abs(other) + side)
        return np.minimum(one, other) - side, np.maximum(one, other) + side

    def learn(self, known: np.ndarray, k: int) -> None:
        """Set the score that all queries' k-th best answers reach. One vector more counts, since one may be the query itself."""
        if len(known) > k:
            self.least = np.sort(self.products(known)[0], axis=0)[-k - 1]


def replicate(usable: DataFrame, k: int, total: int, queries: int, width: int) -> tuple[DataFrame, DataFrame]:
    """Queries with their group (``home``), and each vector with the groups that need it (``homes``)."""
    sample = usable.orderBy(F.xxhash64("id"), "id").limit(max(PIVOTS, round(total ** (1 / 3)))).select("vector").collect()
    pivots = np.zeros((max(1, len(sample)), width))
    for row, r in zip(pivots, sample, strict=False):
        row[:len(r.vector)] = r.vector
    own = pivots[:int(np.clip(queries // QUERIES_PER_GROUP, 1, len(pivots)))]
    directions = own / np.maximum(np.sqrt((own**2).sum(1)), 1e-300)[:, None]
    placed = _place(usable, pivots, directions)

    farthest = Window.partitionBy("cell").orderBy(F.desc("product"), "id")
    known = placed.select("cell", "product", "id", "vector").withColumn("n", F.row_number().over(farthest)).where(F.col("n") <= k + 1)
    groups = Groups(placed.where("is_query").groupBy("home").agg(
        F.min("along").alias("low"), F.max("along").alias("high"), F.max("across").alias("across")).collect(), directions)
    groups.learn(_matrix(known.select("vector").toArrow()["vector"], width), k)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4_096):
                part = batch.slice(at, 4_096)
                needed = groups.products(_matrix(part.column("vector"), width))[1] >= groups.least
                ends = np.concatenate([[0], np.cumsum(needed.sum(1))]).astype(np.int32)
                homes = pa.ListArray.from_arrays(ends, groups.homes[np.nonzero(needed)[1]])
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("vector"), homes], ["id", "vector", "homes"])

    return placed.where("is_query").select("id", "vector", "home"), usable.mapInArrow(choose, "id long, vector array<double>, homes array<long>")


def top_inner_products(df: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding",
                       scale: int = 256) -> DataFrame:
    """For each query row the ``k`` other rows with the highest inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Components are first multiplied by ``scale`` and rounded down, so scores are
    whole numbers; ties go to the smaller id. Queries with fewer other rows get
    all of them. Null vectors, vectors with null or non-finite components and
    rows without a key take no part. Repeated keys count once, shorter vectors
    as if filled up with zeros.
    """
    spark = df.sparkSession
    share_code(spark)
    checkpoint_root(spark)
    usable = (
        df.select(F.col(key).alias("id"), whole_numbers(F.col(vector), scale).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
        .where(F.col("id").isNotNull() & F.col("vector").isNotNull()).dropDuplicates(["id"]).checkpoint()
    )
    total, queries, width = usable.agg(F.count("*"), F.count_if("is_query"), F.max(F.size("vector"))).first()
    width = width or 1
    asked, data = replicate(usable, k, total, queries, width)
    data_parts = max(1, -(-total // DATA_PART))
    # One row for each group, of which there are no more than pivots.
    parts = F.broadcast(asked.groupBy("home").agg(F.ceil(F.count("*") / QUERY_PART).cast("int").alias("query_parts")))

    def part_of(n: Column) -> Column:
        return F.pmod(F.xxhash64("id"), n).cast("int")

    def all_parts(n: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), n - 1))

    data = data.select("id", "vector", F.explode("homes").alias("home")).join(parts, "home").select(
        "id", "vector", "home", all_parts(F.col("query_parts")).alias("query_part"), part_of(F.lit(data_parts)).alias("data_part"))
    # Both sides come from the same rows, so this one's columns get names of their own.
    asked = asked.select(*(F.col(c).alias(c) for c in ("id", "vector", "home"))).join(parts, "home").select(
        "id", "vector", "home", part_of(F.col("query_parts")).alias("query_part"), all_parts(F.lit(data_parts)).alias("data_part"))
    keys = ("home", "query_part", "data_part")
    best = asked.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInArrow(_best(k, width), "query_id long, vec_id long, score long")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
