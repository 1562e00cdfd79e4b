"""Short codes for vectors by product quantisation, in exact whole numbers.

Vectors are cut into parts, and each part position has a codebook that is
refined by k-means. A vector's code lists the nearest entry of each part. Most
of the time goes into finding that entry, so distances to a few fixed pivots
are used to avoid it (LAESA): a part's distances to the pivots are computed
once and stored with it, and only the entries' distances to the pivots change
from round to round. By the triangle inequality the difference of the two is a
lower bound of the distance between part and entry. The entries with the lowest
bounds are measured first, and those whose bound exceeds the best distance
found are never measured.

Distances and means are whole numbers, so results do not depend on how the
rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.tables import BATCH_BYTES, sent_if_small, stored

#: Components become floor(SCALE * x), at most LARGEST in size so that squared distances fit into 64 bits.
SCALE, LARGEST = 1024, 2**26
#: Parts measured against the codebook at a time.
BLOCK = 4096
#: Entries with the lowest bounds that are measured before any is ruled out.
TRIED_FIRST = 3


def whole_numbers(values: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(values.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int64)


def choose_pivots(book: np.ndarray, n: int) -> np.ndarray:
    """``n`` entries far from each other: each is the farthest from those before it."""
    chosen = [0]
    nearest = ((book - book[0]) ** 2).sum(axis=1)
    while len(chosen) < min(n, len(book)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, ((book - book[chosen[-1]]) ** 2).sum(axis=1))
    return book[chosen]


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Euclidean distances, one row for each pivot."""
    return np.sqrt(np.stack([((points - p) ** 2).sum(axis=1) for p in pivots]).astype(np.float64))


def nearest_entries(points: np.ndarray, to_pivots: np.ndarray, book: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of each point's nearest entry; ties go to the lower index.

    ``to_pivots`` has the points' distances to ``pivots``, one row for each pivot.
    """
    from_entries = distances(book, pivots)
    bound = np.zeros((len(book), len(points)))
    for entry, point in zip(from_entries, to_pivots, strict=True):
        np.maximum(bound, np.abs(entry[:, None] - point), out=bound)
    # Square roots are rounded: a bound may be too high by a little.
    bound = np.maximum(bound - 1e-6 - 1e-14 * to_pivots.max(initial=0), 0) ** 2
    index, best, rows = np.zeros(len(points), np.int64), np.full(len(points), np.iinfo(np.int64).max), np.arange(len(points))

    def measure(entry, some) -> None:
        gap = points[some] - book[entry]
        found = np.einsum("ij,ij->i", gap, gap)
        closer = (found < best[some]) | ((found == best[some]) & (entry < index[some]))
        some = some[closer]
        best[some], index[some] = found[closer], entry[closer] if isinstance(entry, np.ndarray) else entry

    for _ in range(min(TRIED_FIRST, len(book))):
        entry = bound.argmin(axis=0)
        measure(entry, rows)
        bound[entry, rows] = np.inf
    possible = bound <= best
    for entry in np.flatnonzero(possible.any(axis=1)).tolist():
        some = np.flatnonzero(possible[entry])
        measure(entry, some[bound[entry, some] <= best[some]])
    return index, best


def _vectors(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows of whole numbers, shorter ones filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    values = whole_numbers(column.flatten().to_numpy(zero_copy_only=False))
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def encode_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    n_pivots: int = 4,
) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all vectors, and the codebooks (one array of entries for each part).

    The first DataFrame has one row per vector: the id, the label, ``code`` (two
    hex digits for each part), ``error`` (squared distance to the entries, summed
    over the parts) and ``label_error`` (errors summed over all rows with the
    label; null is a label as well).

    Codebooks start as the parts of the vectors with the ``entries`` (at most
    256) smallest ids, null ids last, and are refined ``rounds`` times; an entry
    that no part is nearest to stays. Vectors that are null or have a null or
    infinite component or one that is not a number are left out. Vectors of
    different lengths are filled up with zeros, rows with equal ids are separate
    vectors, and without any vector there are no rows and no entries.
    """
    spark = vectors.sparkSession
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    finite = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    kept = vectors.select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector")
    ).where(F.col("vector").isNotNull() & F.forall("vector", finite))
    width = max(kept.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    width += -width % parts
    first = kept.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()  # at most 256 rows
    books = [b.copy() for b in np.split(_vectors(first["vector"], width), parts, axis=1)] if len(first) else []
    pivots = [choose_pivots(b, n_pivots) for b in books]

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _vectors(batch.column(2), width)
            far = [distances(x, p) for x, p in zip(np.split(rows, parts, axis=1), pivots, strict=True)]
            packed = rows.astype("<i4"), np.concatenate(far).T.astype("<f8", order="C")
            binary = [pa.array([r.tobytes() for r in column], pa.binary()) for column in packed]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *binary], ["id", "label", "vector", "to_pivots"])

    id_type, label_type = (kept.schema[c].dataType.simpleString() for c in ("id", "label"))
    table = kept.mapInArrow(prepare, f"id {id_type}, label {label_type}, vector binary, to_pivots binary") if books else None
    if table is None:
        nothing = spark.createDataFrame([], f"`{id_col}` {id_type}, `{label_col}` {label_type}, code string, error long, label_error long")
        return nothing, books
    table = stored(table, "vector-parts")

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Per block of rows: the batch's slice, its parts, and (index, squared distance) for each part."""
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                some = batch.slice(at, BLOCK)
                rows = np.frombuffer(b"".join(some.column("vector").to_pylist()), "<i4").reshape(-1, width)
                far = np.frombuffer(b"".join(some.column("to_pivots").to_pylist()), "<f8").reshape(len(rows), parts, -1)
                cut = np.split(rows.astype(np.int64), parts, axis=1)
                yield some, cut, [nearest_entries(x, far[:, k].T, books[k], pivots[k]) for k, x in enumerate(cut)]

    for _ in range(rounds):
        for (part, entry), (count, total) in _sums(table, assigned, parts, entries, width // parts).items():
            books[part][entry] = total // count

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, _, found in assigned(batches):
            digits = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            error = np.sum([gap for _, gap in found], axis=0)
            yield pa.RecordBatch.from_arrays(
                [some.column("id"), some.column("label"), pa.array([d.tobytes().hex() for d in digits]), pa.array(error, pa.int64())],
                ["id", "label", "code", "error"],
            )

    codes = stored(table.mapInArrow(encode, f"id {id_type}, label {label_type}, code string, error long"), "vector-codes")
    errors = codes.groupBy(F.col("label").alias("summed_label")).agg(F.sum("error").alias("label_error"))
    joined = codes.join(sent_if_small(stored(errors, "label-errors")), F.col("label").eqNullSafe(F.col("summed_label")))
    return joined.select(F.col("id").alias(id_col), F.col("label").alias(label_col), "code", "error", "label_error"), books


def _sums(table: DataFrame, assigned: Callable, parts: int, entries: int, width: int) -> dict[tuple[int, int], tuple[int, np.ndarray]]:
    """For each (part, entry) that any row has: how many rows, and the sum of their parts."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, width), np.int64)
        for _, cut, found in assigned(batches):
            for k, (index, _) in enumerate(found):
                counts[k] += np.bincount(index, minlength=entries)
                np.add.at(sums[k], index, cut[k])
        part, entry = np.nonzero(counts)
        columns = [part.astype(np.int32), entry.astype(np.int32), counts[part, entry]]
        yield pa.RecordBatch.from_arrays(
            [*map(pa.array, columns), pa.array(sums[part, entry].tolist(), pa.list_(pa.int64()))], ["part", "entry", "n", "sums"]
        )

    rows = table.select("vector", "to_pivots").mapInArrow(add_up, "part int, entry int, n long, sums array<long>")
    totals = F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(width)])
    found = rows.groupBy("part", "entry").agg(F.sum("n").alias("n"), totals.alias("sums")).collect()  # parts x entries rows
    return {(r["part"], r["entry"]): (r["n"], np.array(r["sums"], np.int64)) for r in found}
