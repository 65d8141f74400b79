"""Hard negatives for contrastive training: other-label vectors that are nearly as close as a positive.

Vectors are sorted by label and along a Hilbert curve, so neighbours in the order
lie near each other, and written as Parquet files whose row groups are blocks of
one label.  A zone map has the smallest and largest value of every dimension of a
block.  Interval arithmetic on it bounds the inner products an anchor can reach in
the block, and a task reads only blocks where some anchor's score window can
have a hit.  Anchors are taken in batches of bounded size.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equiscreen.llm.common import file_system, map_slices, staged
from equiscreen.llm.topk import matrix
from equiscreen.session import run_dir, ship_package

SCALE = 256
BLOCK_ROWS = 1024
CURVE_DIMENSIONS, CURVE_BITS = 8, 7
ASK_BATCH = 8192
ZONE = "file string, row_group int, label long, low array<double>, high array<double>"
ASK = ["anchor_id", "positive_id", "label", "terms", "low", "high"]


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of cells given by integer coordinates of ``bits`` bits (one row each), by Skilling's transformation."""
    axes = [cells[:, i].astype(np.int64) for i in range(cells.shape[1])]
    # Going down from the largest cube, turn each one so that the curve leaves it where the next begins.
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for i, axis in enumerate(axes):
            upper = (axis >> level & 1).astype(bool)
            swapped = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[i] = axis ^ swapped
            axes[0] = np.where(upper, axes[0] ^ below, axes[0] ^ swapped)
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turned = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (axis ^ turned) >> level & 1
    return keys


def rectangle(terms, width: int) -> np.ndarray:
    """Rows of an Arrow list column, filled up with zeros to ``width``."""
    rows = matrix(terms)
    return np.pad(rows, ((0, 0), (0, width - rows.shape[1])))


def labelled_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id, label, terms``: components times ``SCALE``, rounded down.

    Rows without an id or a label are left out, as are vectors that are null or
    hold null or non-finite components.  An id that repeats counts once, with the
    smallest label and vector.
    """
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    terms = F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double")).cast("double"))
    return (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~broken)
            .select(F.col("vec_id").cast("long").alias("vec_id"), 
                    F.struct(F.col("label").cast("long").alias("label"), terms.alias("terms")).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.label", "row.terms"))


@dataclass(frozen=True)
class Blocks:
    """Files of blocks in ``folder`` with their zone maps."""

    folder: str
    zones: DataFrame
    width: int
    tasks: int

    def spread(self, zones: DataFrame) -> DataFrame:
        """Deal zones, which are small but costly to search, to tasks."""
        return zones.repartition(self.tasks, "file", "row_group")


def write_blocks(vectors: DataFrame, is_anchor: Column, block_rows: int = BLOCK_ROWS) -> Blocks:
    """Sort ``vectors`` along the curve and write them as blocks.

    The curve runs through the dimensions that vary most.  Each attempt of a task
    writes a file of its own, and the zone maps name those that succeeded.
    """
    spark, folder = vectors.sparkSession, run_dir(vectors.sparkSession, "vector-blocks")
    ship_package(spark)
    spans = (vectors.select(F.posexplode("terms")).groupBy("pos")
             .agg(F.min("col").alias("low"), F.max("col").alias("high"), F.var_pop("col").alias("spread")).collect())
    width = len(spans)
    varied = sorted(spans, key=lambda s: (-s["spread"], s["pos"]))[:CURVE_DIMENSIONS]
    chosen, low, high = (np.array([s[c] for s in varied]) for c in ("pos", "low", "high"))

    def place(batch):
        keys = np.zeros(batch.num_rows, np.int64)
        if width:
            values = rectangle(batch.column("terms"), width)[:, chosen.astype(int)]
            cells = (values - low) * ((1 << CURVE_BITS) - 1) / np.maximum(high - low, 1)
            keys = hilbert_keys(cells.clip(0, (1 << CURVE_BITS) - 1).astype(np.int64), CURVE_BITS)
        return {c: batch.column(c) for c in ("vec_id", "label", "terms", "is_anchor")} | {"key": keys}

    def write(batches):
        import pyarrow as pa
        import pyarrow.parquet as pq

        store, inside = file_system(folder)
        name, out, waiting, written = f"{uuid.uuid4().hex}.parquet", None, [], 0

        def block():
            nonlocal out, written
            rows = pa.Table.from_batches(waiting).combine_chunks()
            if out is None:
                store.create_dir(inside, recursive=True)
                out = pq.ParquetWriter(f"{inside}/{name}", rows.schema, filesystem=store)
            out.write_table(rows, row_group_size=max(1, rows.num_rows))
            terms = rectangle(rows.column("terms").combine_chunks(), width)
            written += 1
            return pa.RecordBatch.from_pydict({
                "file": [name], "row_group": pa.array([written - 1], pa.int32()), "label": rows.column("label")[:1].combine_chunks(),
                "low": pa.array([terms.min(0)], pa.list_(pa.float64())), "high": pa.array([terms.max(0)], pa.list_(pa.float64()))})

        try:
            for batch in batches:
                labels = batch.column("label").to_numpy()
                first = 0
                while first < len(labels):
                    if waiting and (waiting[0].column("label")[0].as_py() != labels[first]
                                    or sum(b.num_rows for b in waiting) >= block_rows):
                        yield block()
                        waiting = []
                    room = block_rows - sum(b.num_rows for b in waiting)
                    same = labels[first:first + room] == labels[first]
                    count = len(same) if same.all() else int(np.argmin(same))
                    waiting.append(batch.slice(first, count))
                    first += count
            if waiting:
                yield block()
        finally:
            if out is not None:
                out.close()

    placed = map_slices(vectors.withColumn("is_anchor", F.coalesce(is_anchor, F.lit(False))), place,
                        "vec_id long, label long, terms array<double>, is_anchor boolean, key long", rows=4096)
    ordered = placed.repartitionByRange("label", "key", "vec_id").sortWithinPartitions("label", "key", "vec_id").drop("key")
    zones = staged(ordered.mapInArrow(write, ZONE), "zone-maps")
    count = zones.count()
    tasks = max(1, min(count, max(4 * spark.sparkContext.defaultParallelism, count // 64)))
    return Blocks(folder, zones, width, tasks)


def block_reader(folder: str):
    """A function that reads one block; files stay open while their blocks are read."""
    import pyarrow.parquet as pq

    store, inside = file_system(folder)
    last = (None, None)

    def read(file: str, row_group: int):
        nonlocal last
        if last[0] != file:
            last = file, pq.ParquetFile(store.open_input_file(f"{inside}/{file}"))
        return last[1].read_row_group(row_group).combine_chunks()

    return read


def anchors_with_floor(blocks: Blocks, k: int) -> DataFrame:
    """All anchors as questions for their ``k`` best rows of the same label.

    An anchor's own block already holds rows near it, so their ``k``-th best score
    is a floor for the search in other blocks.
    """
    folder, width = blocks.folder, blocks.width

    def find(batch):
        read = block_reader(folder)
        out = {c: [] for c in ASK}
        for file, row_group in zip(batch.column("file").to_pylist(), batch.column("row_group").to_pylist()):
            rows = read(file, row_group)
            own = np.flatnonzero(rows.column("is_anchor").to_numpy())
            terms = rectangle(rows.column("terms").combine_chunks(), width)
            scores = terms[own] @ terms.T
            scores[np.arange(len(own)), own] = -np.inf
            floor = np.partition(scores, -k, axis=1)[:, -k] if len(terms) > k else np.full(len(own), -np.inf)
            ids = rows.column("vec_id").to_numpy()[own].tolist()
            for column, values in zip(ASK, (ids, ids, [rows.column("label")[0].as_py()] * len(own), list(terms[own]),
                                            floor.tolist(), [np.inf] * len(own))):
                out[column] += values
        return out

    return map_slices(blocks.spread(blocks.zones.select("file", "row_group")), find,
                      "anchor_id long, positive_id long, label long, terms array<double>, low double, high double", rows=8)


class Best:
    """The ``k`` highest scores of each question so far; equal scores go to smaller ids."""

    def __init__(self, questions: int, k: int):
        self.k, self.question, self.score, self.vec_id = k, np.empty(0, int), np.empty(0), np.empty(0, np.int64)
        self.to_reach = np.full(questions, -np.inf)

    def add(self, question: np.ndarray, score: np.ndarray, vec_id: np.ndarray) -> None:
        question, score, vec_id = (np.concatenate(p) for p in (
            (self.question, question), (self.score, score), (self.vec_id, vec_id)))
        order = np.lexsort((vec_id, -score, question))
        question, score, vec_id = question[order], score[order], vec_id[order]
        rank = np.arange(len(question)) - np.searchsorted(question, question)
        last = rank == self.k - 1
        self.to_reach[question[last]] = score[last]
        kept = rank < self.k
        self.question, self.score, self.vec_id = question[kept], score[kept], vec_id[kept]


def search_block(best: Best, asked: dict, chosen: np.ndarray, ids: np.ndarray, terms: np.ndarray, together: int = 512) -> None:
    """Add the hits of one block for the ``chosen`` questions."""
    for first in range(0, len(chosen), together):
        some = chosen[first:first + together]
        scores = asked["terms"][some] @ terms.T
        least = np.maximum(asked["low"][some], best.to_reach[some])
        hit = (scores >= least[:, None]) & (scores <= asked["high"][some][:, None]) & (asked["anchor_id"][some][:, None] != ids)
        crowded = np.flatnonzero(hit.sum(1) > best.k)
        if len(crowded):
            inside = np.where(hit[crowded], scores[crowded], -np.inf)
            hit[crowded] &= inside >= np.partition(inside, -best.k, axis=1)[:, [-best.k]]
        question, row = np.nonzero(hit)
        if len(question):
            best.add(some[question], scores[question, row], ids[row])


def best_in_windows(blocks: Blocks, asks: DataFrame, k: int, same_label: bool, ask_batch: int = ASK_BATCH) -> DataFrame:
    """``anchor_id, positive_id, rank, vec_id, score``: for each question the ``k`` best scores from ``low`` to ``high``.

    ``same_label`` tells whether rows of the anchor's label or of all others are searched.
    """
    folder, width = blocks.folder, blocks.width
    batches = max(1, -(-asks.count() // ask_batch))
    number = F.pmod(F.xxhash64("anchor_id", "positive_id"), F.lit(batches))
    found = None
    for batch in range(batches):
        table = asks.where(number == batch).toArrow()
        asked = {c: table.column(c).to_numpy() for c in ASK if c != "terms"}
        asked["terms"] = rectangle(table.column("terms").combine_chunks(), width) if table.num_rows else np.empty((0, width))
        shared = blocks.zones.sparkSession.sparkContext.broadcast(asked)

        def choose(zones, shared=shared):
            asked = shared.value
            low, high = (rectangle(zones.column(c), width) for c in ("low", "high"))
            positive, negative = np.maximum(asked["terms"], 0).T, np.minimum(asked["terms"], 0).T
            reaches = ((high @ positive + low @ negative >= asked["low"]) & (low @ positive + high @ negative <= asked["high"])
                       & ((zones.column("label").to_numpy()[:, None] == asked["label"]) == same_label))
            used = np.flatnonzero(reaches.any(1))
            return {"file": zones.column("file").take(used), "row_group": zones.column("row_group").take(used),
                    "asked": [np.packbits(r).tobytes() for r in reaches[used]]}

        def search(chosen, shared=shared):
            import pyarrow as pa

            asked, read = shared.value, block_reader(folder)
            best = Best(len(asked["anchor_id"]), k)
            for zones in chosen:
                for zone in zones.to_pylist():
                    rows = read(zone["file"], zone["row_group"])
                    questions = np.flatnonzero(np.unpackbits(np.frombuffer(zone["asked"], np.uint8), count=len(asked["anchor_id"])))
                    terms = rectangle(rows.column("terms").combine_chunks(), width)
                    search_block(best, asked, questions, rows.column("vec_id").to_numpy(), terms)
            yield pa.RecordBatch.from_pydict({
                "anchor_id": asked["anchor_id"][best.question], "positive_id": asked["positive_id"][best.question],
                "vec_id": best.vec_id, "score": best.score.astype(np.int64)})

        wanted = blocks.spread(map_slices(blocks.zones, choose, "file string, row_group int, asked binary", rows=256))
        part = staged(wanted.sortWithinPartitions("file", "row_group")
                      .mapInArrow(search, "anchor_id long, positive_id long, vec_id long, score long"), "best-in-blocks")
        found = part if found is None else found.union(part)
    ranked = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("anchor_id", "positive_id", "rank", "vec_id", "score"))


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   from_percent: int = 50, to_percent: int = 95, block_rows: int = BLOCK_ROWS,
                   ask_batch: int = ASK_BATCH) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` by inner product.

    An anchor's positives are its ``positives`` best other rows of the same label.
    For each, the ``negatives`` best rows of other labels are returned whose score
    is at least ``from_percent`` and at most ``to_percent`` of the positive's.
    Ties go to smaller ids.  Scores are exact as long as they stay below 2**46.
    ``rows`` has ``vec_id, label, embedding``; see :func:`labelled_vectors` for
    rows that take no part.  Other columns stay out.
    """
    blocks = write_blocks(staged(labelled_vectors(rows), "labelled-vectors"), is_anchor, block_rows)
    asks = staged(anchors_with_floor(blocks, positives), "anchors")
    near = staged(best_in_windows(blocks, asks, positives, True, ask_batch)
                  .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # Below zero, no score is both at least the smaller and at most the larger share.
    windows = (near.where("positive_score >= 0").join(asks.select("anchor_id", "label", "terms"), "anchor_id")
               .select("anchor_id", "positive_id", "label", "terms",
                       F.ceil(F.col("positive_score") * from_percent / 100).cast("double").alias("low"),
                       F.floor(F.col("positive_score") * to_percent / 100).cast("double").alias("high")))
    found = best_in_windows(blocks, staged(windows, "score-windows"), negatives, False, ask_batch)
    return (found.join(near, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
