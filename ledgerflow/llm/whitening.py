"""Embedding whitening: uncorrelated components of equal variance, one result per vector.

Many rows carry the same vector, so all arithmetic is done once per distinct
vector, with a weight that says how often it counts:

1. Equal vectors are grouped, with their number of rows.
2. Their weighted sums are added up exactly, and a product of centred matrices
   gives each task's share of the covariance.  Only these sums, as large as the
   dimensions demand, meet on the driver, which finds the components.
3. Each distinct vector is projected once, and the rows are joined to it.
   The at most ``HOT`` vectors that more than one row in ``HOT`` carries are
   broadcast, so their rows stay where they are.

A vector that is null, or that holds a null or a non-finite entry, takes no
part; neither does one with another number of entries than most others (the
longer ones win a tie).  Repeated rows and ids each get their results.
Components along which the vectors do not vary cannot be scaled and are left
out, so equal vectors, like an empty table, give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.frames import written

HOT = 1000
RESULT = ("component int, n long, deviation decimal(38,0), whitened double, explained double, "
          "identity_error double")


def whole_steps(vector: Column, steps: int = 64, shift: int = 1_000_000) -> Column:
    """Each entry as a whole number of steps of ``1 / steps``, plus ``shift``; null unless all are finite."""
    entry = lambda c: F.floor(c.cast("double") * steps) + shift
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < float("inf"))
    return F.when(F.forall(vector, finite), F.transform(vector, entry))


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def _sums(points: DataFrame) -> tuple[int, list[int]]:
    """Total weight and exact weighted sum of each dimension."""
    weight = F.col("weight").cast("decimal(19,0)")
    each = points.select("weight", F.posexplode("x").alias("at", "entry"))
    sums = (each.groupBy("at").agg(F.sum(weight).alias("n"), F.sum(weight * F.col("entry").cast("decimal(19,0)")).alias("s"))
            .orderBy("at").collect())
    return int(sums[0]["n"]), [int(row["s"]) for row in sums]


def _covariance(points: DataFrame, column: str, n: int, whole: list[int], rest: list[int] | np.ndarray) -> np.ndarray:
    """Weighted covariance of an array column, centred at ``whole + rest / n`` before it is multiplied."""
    size, whole, rest = len(whole), np.array(whole), np.array(rest, np.float64) / n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                centred = (_matrix(batch.column(0)) - whole) - rest
                total += (centred * batch.column(1).to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())],
                                         names=["cell", "value"])

    cells = (points.select(column, "weight").mapInArrow(run, "cell long, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").collect())
    return np.array([row["value"] for row in cells]).reshape(size, size) / n


def _principal(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues that stand out from rounding errors, and their unit eigenvectors as columns."""
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    real = values > max(values[0], 0) * len(covariance) * np.finfo(float).eps
    return values[real], vectors[:, real]


def squared_distance(centred: np.ndarray) -> np.ndarray:
    """Exact sum of squares of each row of whole numbers, also beyond 64 bits."""
    largest = int(np.abs(centred).max(initial=0))
    exact = centred if largest * largest * max(1, centred.shape[1]) < 1 << 63 else centred.astype(object)
    return (exact * exact).sum(1)


def whitened(vectors: DataFrame, components: int = 16, by_rows: bool = False) -> DataFrame:
    """One row per row of ``vectors(vec_id, x)`` and component, for whole-number vectors ``x``.

    Components are numbered from 1 by falling variance.  ``by_rows`` weighs
    each distinct vector with its number of rows, otherwise all weigh the same.
    ``n`` is the sum of the weights, ``deviation`` the sum of ``(n * x - S)**2``
    over the dimensions with ``S`` the weighted sums, ``explained`` the
    component's share of the variance, and ``identity_error`` the largest
    difference between the covariance of all results and the identity.
    """
    spark, rows = vectors.sparkSession, vectors.select("vec_id", "x").where("x is not null and size(x) > 0")
    none = spark.createDataFrame([], f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, {RESULT}")
    classes = written(rows.groupBy("x").agg(F.count(F.lit(1)).alias("rows")), "distinct-vectors")
    lengths = (classes.groupBy(F.size("x").alias("size")).agg(F.sum("rows").alias("rows"))
               .orderBy(F.desc("rows"), F.desc("size")).first())
    if lengths is None:
        return none
    points = classes.where(F.size("x") == lengths["size"]).withColumn("weight", F.col("rows") if by_rows else F.lit(1).cast("long"))
    n, sums = _sums(points)
    whole, rest = [s // n for s in sums], [s % n for s in sums]
    covariance = _covariance(points, "x", n, whole, rest)
    values, directions = _principal(covariance, components)
    if not len(values):
        return none
    scaled = directions / np.sqrt(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                centred = (_matrix(batch.column(0)) - np.array(whole)) * n - np.array(rest)
                result = (centred / n) @ scaled
                deviation = pa.array([str(d) for d in squared_distance(centred).tolist()])
                lists = pa.FixedSizeListArray.from_arrays(pa.array(result.ravel()), result.shape[1])
                yield pa.RecordBatch.from_arrays([*batch.columns, deviation, lists.cast(pa.list_(pa.float64()))],
                                                 names=["x", "rows", "weight", "deviation", "whitened"])

    results = written(points.mapInArrow(
        project, "x array<long>, rows long, weight long, deviation string, whitened array<double>"), "whitened-vectors")
    zero = [0] * len(values)
    middle = [row["sum"] for row in results.select("weight", F.posexplode("whitened").alias("at", "entry"))
              .groupBy("at").agg(F.sum(F.col("weight") * F.col("entry")).alias("sum")).orderBy("at").collect()]
    error = float(np.abs(_covariance(results, "whitened", n, zero, middle) - np.eye(len(values))).max())

    often = F.col("rows") * HOT > lengths["rows"]
    hot = F.broadcast(results.where(often).drop("rows", "weight"))
    joined = rows.join(hot, "x").unionByName(
        rows.join(hot.select("x"), "x", "left_anti").join(results.where(~often).drop("rows", "weight"), "x"))
    share = F.element_at(F.lit((values / np.trace(covariance)).tolist()), F.col("at") + 1)
    return joined.select("vec_id", F.col("deviation").cast("decimal(38,0)").alias("deviation"),
                         F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        "whitened", share.alias("explained"), F.lit(error).alias("identity_error"))
