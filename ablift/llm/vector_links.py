"""Find all pairs of embeddings whose cosine reaches a threshold.

Vectors are cut into tiles, and every two tiles are multiplied as 8-bit numbers.
The length of each vector's rounding error bounds how far such a product can be
off, so only pairs within that bound of the threshold are computed again in
double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ablift.llm.components import connected_components
from ablift.llm.storage import stored
from ablift.sources.tables import read_table

TILE_ROWS = 4096
STRIP_ROWS = 512


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whole numbers from -127 to 127, their scales, and the lengths of what rounding took.

    The numbers are held as 32-bit floats: sums of their products stay exact
    up to 1,040 dimensions, and beyond that the slack in ``near`` covers them.
    """
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    whole = np.rint(unit / scale)
    return whole.astype(np.float32), scale[:, 0], np.linalg.norm(unit - whole * scale, axis=1)


def near(a: np.ndarray, b: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``a`` and ``b`` (double precision) whose cosine is at least ``threshold``."""
    sizes_a, sizes_b = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
    (qa, sa, ea), (qb, sb, eb) = quantised(a / sizes_a[:, None]), quantised(b / sizes_b[:, None])
    slack = 1e-6 * (1 + a.shape[1] / 1000)
    for top in range(0, len(a), STRIP_ROWS):
        strip = slice(top, top + STRIP_ROWS)
        about = (qa[strip] @ qb.T) * (sa[strip, None] * sb).astype(np.float32)
        # |u.v - q_u.q_v| <= |q_u| e_v + e_u |v|, where |q_u| <= 1 + e_u and |v| = 1
        off = ((1 + ea[strip, None]) * eb + ea[strip, None] + slack).astype(np.float32)
        x, y = np.nonzero(about >= threshold - off)
        unsure = np.flatnonzero(about[x, y] < threshold + off[x, y])
        held = np.ones(len(x), bool)
        for part in np.array_split(unsure, len(unsure) // 100_000 + 1):
            i, j = x[part] + top, y[part]
            held[part] = np.einsum("ij,ij->i", a[i], b[j]) / (sizes_a[i] * sizes_b[j]) >= threshold
        yield x[held] + top, y[held]


def smallest_reached(ids: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Smallest id connected with each node by links between ``x`` and ``y``."""
    reached = ids.copy()
    while True:
        before = reached.copy()
        np.minimum.at(reached, x, before[y])
        np.minimum.at(reached, y, reached[x])
        if (before == reached).all():
            return reached


def link_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Links and components of all rows of ``vectors`` (``vec_id``, ``embedding``).

    Returns per id ``n_links``, ``component_id`` (the smallest id reachable by
    links) and ``kept`` (it is that id).  Vectors that are null, empty or zero, or hold
    null, infinite or undefined numbers link with nothing, nor do vectors of
    different lengths.  Rows that share an id count as one; rows without are left out.
    """
    rows = stored(vectors.where("vec_id IS NOT NULL").groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "vectors")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    sound = rows.where(F.coalesce(finite, F.lit(False)) & F.exists("embedding", lambda x: x != 0)).withColumn("size", F.size("embedding"))
    tiles = sound.groupBy("size").count().select("size", F.ceil(F.col("count") / TILE_ROWS).cast("int").alias("tiles"))

    def stack(key: tuple, table: pa.Table) -> pa.Table:
        matrix = table["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64)
        ids = table["vec_id"].to_numpy()
        return pa.table({"size": [key[0].as_py()], "tile": [key[1].as_py()], "tiles": [table["tiles"][0].as_py()], "ids": pa.array([ids.tobytes()], pa.large_binary()), "matrix": pa.array([matrix.astype(table["embedding"].type.value_type.to_pandas_dtype()).tobytes()], pa.large_binary())},
                        schema=pa.schema([("size", pa.int32()), ("tile", pa.int32()), ("tiles", pa.int32()), ("ids", pa.binary()), ("matrix", pa.binary())]))

    number = np.dtype({"float": np.float32, "double": np.float64}[vectors.schema["embedding"].dataType.elementType.simpleString()])
    stacked = stored(
        sound.join(tiles, "size").withColumn("tile", F.pmod(F.xxhash64("vec_id"), F.col("tiles")).cast("int"))
        .groupBy("size", "tile").applyInArrow(stack, "size int, tile int, tiles int, ids binary, matrix binary"), "tiles")
    other = stacked.select("size", F.col("tile").alias("with"), F.col("ids").alias("ids2"), F.col("matrix").alias("matrix2"))
    pairs = stacked.withColumn("with", F.explode(F.sequence("tile", F.col("tiles") - 1))).join(other, ["size", "with"])
    many = int(stacked.agg(F.sum(F.col("tiles") - F.col("tile"))).first()[0] or 1)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_py() for c in ("size", "tile", "with", "ids", "ids2", "matrix", "matrix2")}
                same = row["tile"] == row["with"]
                ids, ids2 = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["ids2"], np.int64)
                a, b = (np.frombuffer(row[m], number).reshape(-1, row["size"]).astype(np.float64) for m in ("matrix", "matrix2"))
                found = [(x[x != y], y[x != y]) if same else (x, y) for x, y in near(a, b, threshold)]
                x, y = (np.concatenate(side) for side in zip(*found, strict=True))
                if same:
                    nodes, links = ids, np.bincount(x, minlength=len(ids))
                else:
                    nodes, y = np.concatenate([ids, ids2]), y + len(ids)
                    links = np.bincount(x, minlength=len(nodes)) + np.bincount(y, minlength=len(nodes))
                linked = links > 0
                yield pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(links[linked]), pa.array(smallest_reached(nodes, x, y)[linked])], names=["vec_id", "links", "reached"])

    found = stored(pairs.repartition(many, "size", "tile", "with").mapInArrow(multiply, "vec_id long, links long, reached long"), "tile-links")
    totals = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("reached").alias("b")))
    component = F.coalesce("component", "vec_id")
    return (
        rows.select("vec_id").join(totals, "vec_id", "left").join(components.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
    )


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.9."""
    return link_vectors(read_table(spark, folder, "embeddings"))
