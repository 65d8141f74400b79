"""Exact nearest vectors by inner product, with MaxScore pruning.

Each component of a query is a term, and a shard's column of that component is
the term's postings.  The largest product a term can add in a shard bounds it.
Terms whose bounds together stay below the score to beat are non-essential: the
essential postings are traversed for all vectors of the shard, the others are
probed only for vectors that can still win.  Every task keeps the best vectors
of its shards, and the tasks' lists are merged.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equiscreen.llm.common import read_table, staged
from equiscreen.session import ship_package

SCALE = 256
QUERY_BLOCK = 10_000
PROBED_TERMS = 8


def integer_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id, terms``: components times ``SCALE``, rounded down.

    Vectors that are null or hold null or non-finite components are left out, as
    are rows without an id.
    """
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (rows.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~broken)
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double")).cast("double")).alias("terms")))


def matrix(terms) -> np.ndarray:
    """Rows of an Arrow list column; shorter vectors end in zeros."""
    lengths = terms.value_lengths().to_numpy(zero_copy_only=False)
    values = terms.flatten().to_numpy(zero_copy_only=False)
    width = int(lengths.max(initial=0))
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    full = np.zeros((len(lengths), width))
    full[np.arange(width) < lengths[:, None]] = values
    return full


def best_in_shard(query: np.ndarray, shard: np.ndarray, low: np.ndarray, high: np.ndarray,
                  to_beat: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and scores of the vectors that reach ``to_beat``; ``low`` and ``high`` bound each column."""
    bounds = np.maximum(query * low, query * high)
    order = np.argsort(bounds)
    reachable = np.cumsum(np.maximum(bounds[order], 0))
    # All vectors have all terms, so a vector also loses by what its essential terms lack.
    cheap = int(np.searchsorted(reachable, to_beat))
    essential, others = order[cheap:], order[:cheap][::-1]
    scores = shard[:, essential] @ query[essential]
    rest = bounds[others].sum()
    rows = np.flatnonzero(scores + rest >= to_beat)
    scores = scores[rows]
    for first in range(0, len(others), PROBED_TERMS):
        probed = others[first:first + PROBED_TERMS]
        scores = scores + shard[np.ix_(rows, probed)] @ query[probed]
        rest -= bounds[probed].sum()
        alive = scores + rest >= to_beat
        rows, scores = rows[alive], scores[alive]
    return rows, scores


def search(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, vec_id, score``: the ``k`` best of each task for a bounded set of queries."""
    found = queries.toArrow()
    asked = vectors.sparkSession.sparkContext.broadcast(
        (found.column("vec_id").to_numpy(), matrix(found.column("terms").combine_chunks()) if len(found) else np.empty((0, 0))))

    def run(batches):
        import pyarrow as pa

        ids, terms = asked.value
        best: list[list[tuple[float, int]]] = [[] for _ in ids]
        for batch in batches:
            if not batch.num_rows:
                continue
            names, shard = batch.column("vec_id").to_numpy(), matrix(batch.column("terms"))
            width = min(shard.shape[1], terms.shape[1])
            shard = shard[:, :width]
            low, high = shard.min(0), shard.max(0)
            for i, query in enumerate(terms[:, :width]):
                to_beat = -best[i][-1][0] if len(best[i]) == k else -np.inf
                rows, scores = best_in_shard(query, shard, low, high, to_beat)
                own = names[rows] != ids[i]
                rows, scores = rows[own], scores[own]
                if len(rows) > k:
                    top = scores >= np.partition(scores, -k)[-k]
                    rows, scores = rows[top], scores[top]
                if len(rows):
                    best[i] = sorted(best[i] + list(zip((-scores).tolist(), names[rows].tolist())))[:k]
        hits = [(ids[i], name, -int(score)) for i, row in enumerate(best) for score, name in row]
        columns = list(zip(*hits)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return vectors.mapInArrow(run, "query_id long, vec_id long, score long")


def nearest(rows: DataFrame, is_query, k: int = 5, query_block: int = QUERY_BLOCK) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest inner products of each query, all rows searched.

    ``is_query`` selects the queries; a query never finds its own id.  Ties go to
    the smaller id.  Queries are taken in blocks of about ``query_block``, so what
    is broadcast stays small whatever their number.  Scores are exact as long as
    they stay below 2**53.
    """
    ship_package(rows.sparkSession)
    vectors = staged(integer_vectors(rows), "integer-vectors")
    queries = vectors.where(is_query)
    blocks = max(1, -(-queries.count() // query_block))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    found = None
    for number in range(blocks):
        part = staged(search(vectors, queries.where(block == number), k), "nearest-in-shards")
        found = part if found is None else found.union(part)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, to inspect what a corpus holds close together."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
