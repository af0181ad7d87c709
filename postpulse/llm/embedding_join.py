"""All pairs of vectors of one label within a cosine threshold, exactly.

On unit vectors a cosine threshold is a distance r. Each vector's home is the cell of
its nearest pivot. If u lives in cell p and v in cell q, and they are at most r
apart, the triangle inequality gives d(v, p) <= d(v, q) + 2r; so a vector visits just
the cells within that bound, and every cell finds all links of those that live there
on its own. Large cells are cut into blocks of residents and visitors. A task sends
on counts and who reaches whom, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.components import components, reached

RESIDENTS, VISITORS = 1024, 4096


def unit_rows(vectors: list) -> np.ndarray:
    """The vectors in double precision, each of length 1."""
    rows = np.array(vectors, np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def choose_pivots(sample: np.ndarray, n: int) -> np.ndarray:
    """Vectors of the sample that are far from each other."""
    chosen, nearest = [0], sample @ sample[0]
    while len(chosen) < min(n, len(sample)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, sample @ sample[chosen[-1]])
    return sample[chosen]


def linkable(vectors: DataFrame) -> DataFrame:
    """The rows that can link: labelled, and of a vector that is finite, whole and not zero."""
    infinite = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    whole = ~F.exists("embedding", infinite) & F.exists("embedding", lambda x: x != 0)
    return vectors.select("vec_id", "label", "embedding").dropna().filter(whole)


def cell_links(vectors: DataFrame, threshold: float, folder: str, n_pivots: int | None = None) -> DataFrame:
    """Links of ``vectors`` (vec_id, label, embedding) found cell by cell.

    Rows are (vec_id, n, reaches): how many others a vector links to within one block,
    or a smaller id that it reaches there. One pivot comes with every 16,000 vectors,
    from 8 to 512, taken from a sample of some 2,000 to 4,000.
    """
    spark = vectors.sparkSession
    vectors = linkable(vectors).withColumn("size", F.size("embedding"))
    n = vectors.count()
    pivots, most = {}, n_pivots or min(512, max(8, n // 16_000))
    if n:
        sample = vectors.select("size", "embedding").sample(min(1.0, max(2000, 8 * most) / n), seed=1).limit(5000).toPandas()
        for size, rows in sample.groupby("size"):
            pivots[size] = choose_pivots(unit_rows(rows["embedding"].tolist()), most)
    shipped = spark.sparkContext.broadcast(pivots)
    bound = 2 * np.arccos(threshold) + 1e-6  # arccos loses half of the digits near 1.

    @F.pandas_udf("array<int>")
    def cells(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        """A vector's home and then the other cells it visits."""
        for batch in batches:
            out = pd.Series([None] * len(batch), dtype=object)
            for size, rows in batch.groupby(batch.map(len)):
                known = shipped.value.get(size)
                if known is None:
                    found = [[0]] * len(rows)
                else:
                    angles = np.arccos(np.clip(unit_rows(rows.tolist()) @ known.T, -1, 1))
                    home = angles.argmin(axis=1)
                    near = angles <= angles.min(axis=1, keepdims=True) + bound
                    near[np.arange(len(rows)), home] = False
                    found = [[h, *np.flatnonzero(x)] for h, x in zip(home, near, strict=True)]
                out[rows.index] = pd.Series(found, index=rows.index, dtype=object)
            yield out

    vectors.withColumn("cells", cells("embedding")).write.parquet(f"{folder}/cells.parquet")
    placed = spark.read.parquet(f"{folder}/cells.parquet").select("*", F.posexplode("cells").alias("place", "cell")).drop("cells")
    cell = ["label", "size", "cell"]
    blocks = placed.groupBy(*cell).agg(
        F.ceil(F.count_if(F.col("place") == 0) / RESIDENTS).cast("int").alias("resident_blocks"),
        F.ceil(F.count("*") / VISITORS).cast("int").alias("visitor_blocks"),
    )
    placed = placed.join(blocks.filter("resident_blocks > 0"), cell)
    own = lambda count: F.pmod(F.xxhash64("vec_id"), F.col(count)).cast("int")
    every = lambda count: F.sequence(F.lit(0), F.col(count) - 1)
    visits = placed.select(*cell, "vec_id", "embedding", F.lit(False).alias("lives"), own("visitor_blocks").alias("visitors"), F.explode(every("resident_blocks")).alias("residents"))
    lives = placed.filter("place = 0").select(*cell, "vec_id", "embedding", F.lit(True).alias("lives"), F.explode(every("visitor_blocks")).alias("visitors"), own("resident_blocks").alias("residents"))

    def link(block: pa.Table) -> pa.Table:
        ids, vectors = block["vec_id"].to_numpy(), unit_rows(block["embedding"].to_pylist())
        lives = block["lives"].to_numpy()
        linked = vectors[lives] @ vectors[~lives].T >= threshold
        linked &= ids[lives][:, None] != ids[~lives]
        counts = linked.sum(axis=1)
        some = counts > 0
        low, least = reached(linked, ids[lives], ids[~lives])
        return pa.table(
            {
                "vec_id": np.concatenate((ids[lives][some], low)),
                "n": np.concatenate((counts[some], np.zeros(len(low), np.int64))),
                "reaches": pa.concat_arrays([pa.nulls(int(some.sum()), pa.int64()), pa.array(least, pa.int64())]),
            }
        )

    union = lives.select(*visits.columns).union(visits)
    return union.groupBy(*cell, "residents", "visitors").applyInArrow(link, "vec_id long, n long, reaches long")


def near_vectors(vectors: DataFrame, folder: str, threshold: float = 0.93) -> DataFrame:
    """One row per row of ``vectors``: vec_id, n_links, component_id and kept.

    Vectors link when their labels are equal and their cosine is at least
    ``threshold``. Those that are null, zero or not finite, or have no label, link with
    nothing. Rows that share a vec_id count as one vector's and don't link with each
    other. A null vec_id has no component and is kept.
    """
    spark = vectors.sparkSession
    cell_links(vectors, threshold, folder).write.parquet(f"{folder}/links.parquet")
    links = spark.read.parquet(f"{folder}/links.parquet")
    counts = links.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    reach = links.filter("reaches is not null").select(F.col("vec_id").alias("a"), F.col("reaches").alias("b"))
    groups = components(reach, f"{folder}/components").withColumnRenamed("id", "vec_id")
    return (
        vectors.select("vec_id")
        .join(counts, "vec_id", "left")
        .join(groups, "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
            F.coalesce(F.coalesce("component", "vec_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
        )
    )
