"""Near-duplicate groups of documents by the distance of their SimHash fingerprints.

Two 64-bit fingerprints that differ in at most three bits differ in at most one
bit in one of their two halves.  So each half is indexed under its 32 variants
with one bit left out: such a pair shares one variant, an equality join finds
it, and the full distance verifies it.  Only different fingerprints are
compared, so copies cost nothing, and a variant shared by very many
fingerprints is split into cells of bounded size that together hold every pair.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscreen.llm.common import map_slices, read_table, staged, texts
from equiscreen.llm.graph import connected, forest
from equiscreen.session import ship_package

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
CELL_ROWS = 1000
_HASHES = 1 << 15


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a whole text as an unsigned number; 0 if it has no words."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    spans = list(zip(starts[:len(words) - last].tolist(), ends[last:].tolist()))
    ones = np.zeros(64, np.int64)
    for first in range(0, len(spans), _HASHES):
        part = spans[first:first + _HASHES]
        hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in part), "<u8", len(part))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` of every row, the fingerprint's 64 bits as a signed long."""
    return map_slices(texts(docs), lambda rows: {
        "doc_id": rows.column("doc_id").to_pylist(),
        "fingerprint": np.array([fingerprint(t, shingle_words) for t in rows.column("text").to_pylist()],
                                np.uint64).view(np.int64)},
        "doc_id long, fingerprint long")


def _variants(distinct: DataFrame) -> DataFrame:
    """``variant, fingerprint``: both halves, each with one of its bits left out."""
    half = F.expr("shiftrightunsigned(fingerprint, 32 * (bit div 32)) & 4294967295L")
    return (distinct.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit"))
            .select((half.bitwiseAND(F.expr("~shiftleft(1L, bit % 32)"))
                     .bitwiseOR(F.expr("shiftleft(cast(bit as bigint), 32)"))).alias("variant"), "fingerprint"))


def _cells(variants: DataFrame) -> DataFrame:
    """Split variants with many fingerprints: parts of about ``CELL_ROWS`` rows, one cell for every two parts."""
    large = (variants.groupBy("variant").count().where(F.col("count") > CELL_ROWS)
             .select("variant", F.ceil(F.col("count") / CELL_ROWS).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    return (variants.join(large, "variant", "left")
            .withColumn("part", F.coalesce(part, F.lit(0)))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("parts"), F.lit(1)) - 1)))
            .select("variant", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                    "fingerprint"))


def near_pairs(group: np.ndarray, prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, root) that connect all rows of equal, sorted ``group`` within ``max_distance``."""
    left, right = [], []
    rows, step = np.arange(len(group), dtype=np.int32), 1
    while len(rows := rows[rows + step < len(group)]):
        rows = rows[group[rows] == group[rows + step]]
        near = rows[np.bitwise_count(prints[rows] ^ prints[rows + step]) <= max_distance]
        left.append(near)
        right.append(near + step)
        step += 1
    if not left:
        return prints[:0], prints[:0]
    values, index = np.unique(prints, return_inverse=True)
    root = forest(index[np.concatenate(left)], index[np.concatenate(right)], len(values))
    linked = np.flatnonzero(root != np.arange(len(values)))
    return values[linked], values[root[linked]]


def links(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``a, b``: links that join all fingerprints reachable over steps of at most ``max_distance`` bits."""
    if not 0 <= max_distance <= 3:
        raise ValueError("two halves with one free bit find at most three differing bits")
    ship_package(distinct.sparkSession)

    def verify(batches):
        import pyarrow as pa

        rest = np.empty((4, 0), np.int64)
        for batch in _with_end(batches):
            if batch is not None:
                new = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(4)])
                rest = np.concatenate([rest, new], axis=1)
            if not rest.shape[1]:
                continue
            begins = np.concatenate([[True], (rest[:3, 1:] != rest[:3, :-1]).any(0)])
            whole = rest.shape[1] if batch is None else int(np.flatnonzero(begins)[-1])
            if whole:
                a, b = near_pairs(np.cumsum(begins[:whole]), rest[3, :whole].view(np.uint64), max_distance)
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])
                rest = rest[:, whole:]

    return (_cells(_variants(distinct)).repartition("variant", "low", "high")
            .sortWithinPartitions("variant", "low", "high").mapInArrow(verify, "a long, b long").distinct())


def _with_end(batches):
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``docs``.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_distance`` differing bits.  Null and empty texts have fingerprint 0.
    Rows without an id take part, but never name a group.
    """
    prints = staged(fingerprints(docs, shingle_words), "fingerprints")
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected(links(distinct, max_distance))
    grouped = (distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
               .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    named = grouped.join(grouped.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return prints.join(named.select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents that are nearly the same, so that training sees each text once."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
