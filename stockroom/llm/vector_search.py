"""Exact search for the largest inner products among whole-number vectors.

All vectors are stored in order of descending length. A rotation onto the singular vectors of the
whole table moves most of a product into its first components. Tasks go through their vectors from
the longest on: the product of two lengths bounds the product of two vectors (Cauchy-Schwarz), and
so does a partial sum over the first rotated components plus the product of the two residual
lengths. Only pairs whose bound reaches a query's k-th best score are multiplied in full.

Queries are taken in blocks of bounded size, each of which is sent to all tasks; vectors never move
for a search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.operators.ranking import rank_rows
from stockroom.session import work_folder

#: Vectors multiplied at once by a task.
CHUNK = 1024

#: Queries of a block, and long vectors that give them their first bounds, for up to 64 components.
#: Both become fewer for wider vectors, so that a block keeps its size in bytes.
BLOCK_ROWS = 2048

#: Whole numbers up to this size, and sums of them, are exact in double precision.
EXACT = float(1 << 53)

LONG = np.iinfo(np.int64)

FOUND_SCHEMA = "query_row long, query_id long, vec_id long, row long, score long"


def scaled(column: pa.Array, scale: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Whole-number components floor(scale * x), short vectors filled with zeros, and usable rows."""
    if not len(column):
        return np.zeros((0, width)), np.zeros(0, bool)
    column = column.cast(pa.large_list(pa.float64()))
    lengths = np.diff(column.offsets.to_numpy())
    values = column.values.slice(column.offsets[0].as_py(), int(lengths.sum())).to_numpy(zero_copy_only=False)
    with np.errstate(invalid="ignore", over="ignore"):
        values = np.floor(values * scale)
    row = np.repeat(np.arange(len(column)), lengths)
    out = np.zeros((len(column), width))
    out[row, np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    usable = np.isfinite(out).all(axis=1) & ~column.is_null().to_numpy(zero_copy_only=False)
    return out, usable


def exact_products(a: np.ndarray, b: np.ndarray, most: float) -> np.ndarray:
    """Inner products of whole-number rows as 64-bit integers; larger ones are clipped to that range.

    ``most`` is the largest product of two lengths, which bounds every partial sum.
    """
    if most < EXACT:
        return (a @ b.T).astype(np.int64)
    whole = [[int(x) for x in row] for row in b]
    out = [[min(max(sum(int(x) * y for x, y in zip(row, other, strict=True)), LONG.min), LONG.max) for other in whole] for row in a]
    return np.array(out, np.int64).reshape(len(a), len(b))


class Queries:
    """A block of queries with the best vectors found so far for each."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, values: np.ndarray, rotation: np.ndarray, k: int) -> None:
        self.ids, self.rows, self.values, self.rotation, self.k = ids, rows, values, rotation, k
        self.length = np.sqrt((values**2).sum(axis=1))
        self.lead = max(1, values.shape[1] // 4)
        self.first, self.rest = self.split(values)
        self.least = np.full(len(ids), -np.inf)
        self.forget()

    def forget(self) -> None:
        """Drop the vectors found; the scores they have to reach stay."""
        shape = (len(self.ids), 0)
        self.best = np.zeros(shape, np.int64), np.zeros(shape, np.int64), np.zeros(shape, np.int64)

    def split(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First rotated components of vectors, and the length of what the others hold."""
        turned = values @ self.rotation
        return turned[:, : self.lead], np.sqrt((turned[:, self.lead :] ** 2).sum(axis=1))

    def add(self, ids: np.ndarray, rows: np.ndarray, values: np.ndarray, length: np.ndarray) -> bool:
        """Take in vectors in order of descending length; False once no later one can matter."""
        slack = 1 + 1e-9  # the rotation is rounded
        near = np.flatnonzero(self.length * length[0] * slack >= self.least)
        if not len(near):
            return False
        first, rest = self.split(values)
        spare = 1e-9 * self.length[near, None] * length[None, :] + 1e-6
        bound = self.first[near] @ first.T + self.rest[near, None] * rest[None, :] + spare
        open_pairs = bound >= self.least[near, None]
        some, columns = open_pairs.any(axis=1), np.flatnonzero(open_pairs.any(axis=0))
        near, open_pairs = near[some], open_pairs[some][:, columns]
        if not len(near):
            return True
        order = np.argsort(ids[columns], kind="stable")  # of equal scores, smaller ids come first
        columns, open_pairs = columns[order], open_pairs[:, order]
        score = exact_products(self.values[near], values[columns], float(self.length[near].max() * length[0]))
        open_pairs &= self.rows[near, None] != rows[None, columns]
        self._merge(near, score, open_pairs, ids[columns], rows[columns])
        return True

    def _merge(self, near: np.ndarray, score: np.ndarray, open_pairs: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        most = min(self.k, score.shape[1])
        lowest = np.where(open_pairs, score, LONG.min)
        if most < score.shape[1]:
            kth = -np.partition(-np.maximum(lowest, -LONG.max), most - 1, axis=1)[:, most - 1]
            above = open_pairs & (score > kth[:, None])
            tied = open_pairs & (score == kth[:, None])
            tied &= np.cumsum(tied, axis=1) <= (most - above.sum(axis=1))[:, None]
            open_pairs = above | tied
        query, at = np.nonzero(open_pairs)
        place = np.arange(len(query)) - np.searchsorted(query, query)
        fresh = np.full((3, len(near), most), LONG.min)
        fresh[1:] = LONG.max
        fresh[0, query, place], fresh[1, query, place], fresh[2, query, place] = score[query, at], ids[at], rows[at]
        width = self.best[0].shape[1]
        if width < self.k:
            more = min(self.k, width + most) - width
            fill = (LONG.min, LONG.max, LONG.max)
            self.best = tuple(np.pad(x, ((0, 0), (0, more)), constant_values=f) for x, f in zip(self.best, fill, strict=True))
        both = [np.concatenate([old[near], new], axis=1) for old, new in zip(self.best, fresh, strict=True)]
        # Descending scores as ascending keys: ~x reverses the order of all 64-bit integers.
        order = np.lexsort((both[2], both[1], ~both[0]), axis=1)[:, : self.best[0].shape[1]]
        for old, new in zip(self.best, both, strict=True):
            old[near] = np.take_along_axis(new, order, axis=1)
        if self.best[0].shape[1] == self.k:
            full = self.best[2][near, -1] != LONG.max
            self.least[near] = np.where(full, np.maximum(self.least[near], self.best[0][near, -1]), self.least[near])

    def found(self) -> pa.RecordBatch:
        query, place = np.nonzero(self.best[2] != LONG.max)
        score, ids, rows = (x[query, place] for x in self.best)
        return pa.record_batch([pa.array(x) for x in (self.rows[query], self.ids[query], ids, rows, score)], names=["query_row", "query_id", "vec_id", "row", "score"])


def sort_by_length(vectors: DataFrame, scale: int, width: int, path: str) -> DataFrame:
    """Store all usable vectors from the longest to the shortest; copies spread over all tasks."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, usable = scaled(batch.column("embedding"), scale, width)
            length = np.sqrt((np.where(usable[:, None], values, 0) ** 2).sum(axis=1))
            yield batch.append_column("length", pa.array(length)).filter(pa.array(usable))

    rows = vectors.where("vec_id is not null and embedding is not null").select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"), "embedding", "is_query"
    )
    schema = f"row long, vec_id long, embedding {vectors.schema['embedding'].dataType.simpleString()}, is_query boolean, length double"
    measured = rows.mapInArrow(measure, schema)
    order = [F.desc("length"), F.xxhash64("row")]
    measured.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(path)
    return vectors.sparkSession.read.schema(schema).parquet(path)


def singular_vectors(vectors: DataFrame, scale: int, width: int) -> np.ndarray:
    """Rotation onto the singular vectors of all rows, from their products of components."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            values, _ = scaled(batch.column("embedding"), scale, width)
            length = np.maximum(np.sqrt((values**2).sum(axis=1, keepdims=True)), 1)
            total += (values / length).T @ (values / length)
        cell = np.flatnonzero(total)
        yield pa.record_batch([pa.array(cell), pa.array(total.ravel()[cell])], names=["cell", "value"])

    cells = vectors.select("embedding").mapInArrow(multiply, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(width * width)
    total[cells.column("cell").to_numpy()] = cells.column("value").to_numpy()
    return np.linalg.eigh(total.reshape(width, width))[1][:, ::-1]


def long_vectors(stored: DataFrame, size: int) -> pa.Table:
    """About ``size`` of the longest vectors, in order; of many equally long ones an even choice."""
    rows = stored.count()
    if rows <= size:
        chosen = stored
    else:
        cut = stored.agg(F.percentile_approx("length", F.lit(1 - size / rows), F.lit(10_000))).first()[0]
        reached = stored.where(F.col("length") >= cut)
        share = size / reached.count()
        chosen = reached.where(F.pmod(F.xxhash64("row"), F.lit(1 << 20)) < int(share * (1 << 20)))
    return chosen.select("vec_id", "row", "embedding", "length").toArrow().sort_by([("length", "descending")])


def largest_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """For each query row, the ``k`` other rows with the largest inner products.

    ``vectors`` needs ``vec_id`` and ``embedding``, an array of numbers; other columns are ignored.
    Component x counts as floor(scale * x). Ties go to the smaller ``vec_id``. Rows without an id,
    without a vector, or with null or non-finite components take no part. A shorter vector counts as
    filled up with zeros. Repeated rows are rows of their own: each is found, and each one that is a
    query gets its own result. Scores beyond 64 bits are clipped to that range.

    Returns query_id, rank (from 1), vec_id and score.
    """
    spark = vectors.sparkSession
    folder = work_folder(spark, "vectors")
    known = vectors.select("vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("is_query"))
    width = max(1, known.agg(F.max(F.size("embedding"))).first()[0] or 0)
    stored = sort_by_length(known, scale, width, f"{folder}/sorted")
    rotation = singular_vectors(stored, scale, width)
    size = min(BLOCK_ROWS, max(1, 64 * BLOCK_ROWS // width))
    longest = long_vectors(stored, size)
    queries = rank_rows(stored.where("is_query").select("vec_id", "row", "embedding", "length"), [F.desc("length"), F.asc("row")])
    blocks = -(-queries.count() // size)
    result = "query_id long, rank int, vec_id long, score long"
    for b in range(blocks):
        block = queries.where(F.col("rank").between(b * size + 1, (b + 1) * size)).toArrow()
        values, _ = scaled(block.column("embedding").combine_chunks(), scale, width)
        asked = Queries(block.column("vec_id").to_numpy(), block.column("row").to_numpy(), values, rotation, k)
        _search(asked, longest, scale, width)
        asked.forget()
        best = _search_all(stored, asked, scale, width)
        place = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row"))
        best.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score").write.parquet(f"{folder}/found/block={b}")
    if not blocks:
        return spark.createDataFrame([], result)
    return spark.read.schema(result).parquet(*[f"{folder}/found/block={b}" for b in range(blocks)])


def _search(asked: Queries, batch: pa.RecordBatch | pa.Table, scale: int, width: int) -> bool:
    """Let a block of queries see a batch of vectors, longest first; False once it may stop."""
    for start in range(0, batch.num_rows, CHUNK):
        part = batch.slice(start, CHUNK)
        embedding = part.column("embedding")
        embedding = embedding.combine_chunks() if isinstance(embedding, pa.ChunkedArray) else embedding
        values, _ = scaled(embedding, scale, width)
        if not asked.add(part.column("vec_id").to_numpy(), part.column("row").to_numpy(), values, part.column("length").to_numpy()):
            return False
    return True


def _search_all(stored: DataFrame, asked: Queries, scale: int, width: int) -> DataFrame:
    """The best vectors that each task finds for a block of queries."""
    shared = stored.sparkSession.sparkContext.broadcast(asked)
    # Vectors shorter than this can't reach any query's score; the reader skips their row groups.
    with np.errstate(divide="ignore", invalid="ignore"):
        reach = np.where(asked.length > 0, asked.least / asked.length, -np.inf)
    shortest = float(reach.min()) * (1 - 1e-9)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine = shared.value
        mine.forget()
        for batch in batches:
            # A task may read several stretches of the sorted table, so it looks at every batch.
            _search(mine, batch, scale, width)
        yield mine.found()

    wanted = stored.where(F.col("length") >= shortest) if np.isfinite(shortest) else stored
    return wanted.select("vec_id", "row", "embedding", "length").mapInArrow(run, FOUND_SCHEMA)
