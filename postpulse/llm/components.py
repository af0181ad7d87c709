"""Connected components of links too many for one machine.

Links are turned into stars round the smallest id of each component. In turn, every
id ties its larger neighbours to its smallest one, and then its smaller neighbours
likewise. A hub costs one row for each of its links, never a gathered group.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reached(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and column reaches through a matrix of links.

    The ids come with the other side's; an id may stand on both. Only ids that reach
    a smaller one are returned, with what they reach.
    """
    own, other = linked.any(axis=1), linked.any(axis=0)
    linked, rows, columns = linked[own][:, other], rows[own], columns[other]
    if not len(rows):
        return rows, rows
    far = np.iinfo(np.int64).max
    left, right = rows, columns
    while True:
        new_left = np.minimum(left, np.where(linked, right, far).min(axis=1))
        new_right = np.minimum(right, np.where(linked, new_left[:, None], far).min(axis=0))
        if np.array_equal(new_left, left) and np.array_equal(new_right, right):
            break
        left, right = new_left, new_right
    ids, least = np.concatenate((rows, columns)), np.concatenate((left, right))
    return ids[ids != least], least[ids != least]


def components(links: DataFrame, folder: str, most_rounds: int = 40) -> DataFrame:
    """(id, component) for every id of ``links`` (a, b): the smallest id it reaches.

    Links may repeat and point either way; a link to itself or to null is left out.
    Each round is written to ``folder``, so a lost executor costs no earlier round.
    Raises RuntimeError if the rounds don't suffice, which takes a chain of more than
    about two to the power of their number.
    """
    spark = links.sparkSession
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen = None
    for k in range(most_rounds):
        links.write.parquet(f"{folder}/round-{k}")
        links = spark.read.parquet(f"{folder}/round-{k}")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        seen = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = links.select(F.col("b").alias("a"), F.col("a").alias("to")).join(least, "a").select(F.col("to").alias("a"), F.col("least").alias("b"))
        larger = larger.filter("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = smaller.union(least.select("a", "least")).filter("a <> b").distinct()
    raise RuntimeError(f"components not complete after {most_rounds} rounds")
