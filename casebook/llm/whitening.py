"""Embeddings projected on their principal components and scaled to unit variance.

The vectors become a distributed block matrix.  Its product with its own
transpose is the scatter matrix, whose eigenvectors are found locally, and the
product with the whitening matrix projects all rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.llm.checkpoints import written

#: Entries count in steps of 1/1024 from here, so sums over any number of rows are exact.
STEPS, OFFSET = 1024, 100_000


def whole_vectors(embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``vec_id`` and ``x``, each entry as the whole number ``floor(1024 c) + 100000``.

    Vectors that are NULL or hold NULL or non-finite entries are left out, and
    so are those not as long as most.
    """
    entries = F.col(vector_column).cast("array<double>")
    usable = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = embeddings.select(F.col(id_column).alias("vec_id"), entries.alias("c")).filter(F.col("c").isNotNull() & usable)
    lengths = rows.groupBy(F.size("c").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = lengths["length"] if lengths else 0
    return rows.filter(F.size("c") == length).select(
        "vec_id", F.transform("c", lambda c: F.floor(c * STEPS) + OFFSET).alias("x"))


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with ``index`` from 0 on without gaps; only row counts per partition reach Spark's driver."""
    marked = written(rows.withColumn("mark", F.monotonically_increasing_id()))
    part = F.shiftright("mark", 33)
    counts = sorted((r["part"], r["count"]) for r in marked.groupBy(part.alias("part")).count().collect())
    starts, total = [], 0
    for number, count in counts:
        starts.append((number, total))
        total += count
    begin = marked.sparkSession.createDataFrame(starts, "part long, begin long")
    return marked.withColumn("part", part).join(begin, "part").withColumn(
        "index", F.col("begin") + F.col("mark").bitwiseAND((1 << 33) - 1)).drop("part", "begin", "mark")


def _times(left: BlockMatrix, right: BlockMatrix, splits: int) -> BlockMatrix:
    """Matrix product whose partial products are spread over ``splits`` tasks for each block of the result.

    PySpark's own ``multiply`` has no such number, and one block of the result
    would then bring all rows into one task.
    """
    product = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, left.rowsPerBlock, right.colsPerBlock)


def _local_block(matrix: np.ndarray, spark, size: int) -> BlockMatrix:
    """A small matrix as a block matrix with blocks of ``size`` rows and columns."""
    rows = spark.createDataFrame(list(enumerate(matrix.tolist())), "index long, v array<double>")
    return _row_matrix(rows.select("index", array_to_vector("v").alias("vector")), *matrix.shape).toBlockMatrix(size, size)


def _row_matrix(rows: DataFrame, n_rows: int, n_columns: int) -> IndexedRowMatrix:
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(rows, "vector"), n_rows, n_columns)


def whiten(embeddings: DataFrame, components: int = 8, id_column: str = "vec_id",
           vector_column: str = "embedding", block: int = 1024) -> DataFrame:
    """One row for each usable vector and principal component, numbered from 1 by falling variance.

    Columns: ``vec_id``; ``component``; ``n``, the vectors used;
    ``deviation``, the squared distance from the mean in whole numbers times
    ``n`` squared, exact, or NULL beyond 64 bits; ``whitened``, the projection
    in standard deviations; ``explained``, the component's share of all
    variance; and ``identity_error``, the largest difference between the
    covariance of ``whitened`` and the identity matrix.

    Components without variance are left out, so equal vectors and an empty
    table have no rows.  Repeated ids stay separate rows.  The matrices that
    reach Spark's driver are as large as a vector is long, squared.
    """
    spark = embeddings.sparkSession
    rows = written(_numbered(whole_vectors(embeddings, id_column, vector_column)))
    empty = spark.createDataFrame(
        [], rows.select("vec_id").schema.add("component", "integer").add("n", "long").add("deviation", "long").add(
            "whitened", "double").add("explained", "double").add("identity_error", "double"))
    first = rows.first()
    length = len(first["x"]) if first else 0
    if not length:
        return empty
    n, *sums = rows.agg(F.count(F.lit(1)), *(F.sum(F.get("x", F.lit(i))) for i in range(length))).first()

    # Centred at the whole number next to the mean: products of rows stay exact, what is left of the mean is subtracted below.
    near = [(2 * s + n) // (2 * n) for s in sums]
    rest = np.array([(s - n * m) / n for s, m in zip(sums, near)])
    middle = F.array(*(F.lit(m) for m in near))
    centred = F.zip_with("x", middle, lambda x, m: (x - m).cast("double"))
    matrix = _row_matrix(rows.select("index", array_to_vector(centred).alias("vector")), n, length).toBlockMatrix(block, block)
    splits = int(spark.conf.get("spark.sql.shuffle.partitions"))
    scatter = _times(matrix.transpose(), matrix, splits).toLocalMatrix().toArray()
    covariance = scatter / n - np.outer(rest, rest)
    values, vectors = np.linalg.eigh(covariance)
    order = [i for i in np.argsort(-values, kind="stable")[:components] if values[i] > 1e-12 * max(values.max(), 1e-300) and values[i] > 1e-9]
    if not order:
        return empty
    basis = vectors[:, order] / np.sqrt(values[order])

    projected = _times(matrix, _local_block(basis, spark, block), 1).toIndexedRowMatrix()
    found = MLUtils.convertVectorColumnsToML(
        callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model), "vector")
    shift = F.array(*(F.lit(float(s)) for s in rest @ basis))
    white = found.select("index", F.zip_with(vector_to_array("vector"), shift, lambda w, s: w - s).alias("white"))
    # n * x - S for each dimension, by way of the whole number next to the mean.
    total = F.array(*(F.lit(s - n * m) for s, m in zip(sums, near)))
    gaps = F.zip_with(F.zip_with("x", middle, lambda x, m: x - m), total, lambda d, t: F.try_subtract(F.try_multiply(d, F.lit(n)), t))
    deviation = F.aggregate(gaps, F.lit(0).cast("long"), lambda sum_, gap: F.try_add(sum_, F.try_multiply(gap, gap)))
    whitened = written(rows.select("index", "vec_id", deviation.alias("deviation")).join(white, "index"))

    count = len(order)
    means = [F.avg(F.get("white", F.lit(i))) for i in range(count)]
    pairs = [(i, j) for i in range(count) for j in range(i, count)]
    products = [F.avg(F.get("white", F.lit(i)) * F.get("white", F.lit(j))) for i, j in pairs]
    measured = whitened.agg(*(c.alias(f"c{i}") for i, c in enumerate([*means, *products]))).first()
    error = max(abs(measured[count + p] - measured[i] * measured[j] - (i == j)) for p, (i, j) in enumerate(pairs))
    shares = F.array(*(F.lit(float(values[i] / np.trace(covariance))) for i in order))
    return whitened.select("vec_id", "deviation", F.posexplode("white").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(float(error)).alias("identity_error"))
