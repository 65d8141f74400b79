"""Documents that contain items of a benchmark, even with some words replaced.

Spaced seeds are fixed masks over neighbouring words that ignore some positions.
The masks below leave no gap: five words of which at most one was replaced
always share a seed.  Seeds of benchmark and documents are joined by their
hash, hits are counted per document, item and neighbouring alignments, and where
there are enough the overlap is extended and verified word by word.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equiscreen.llm.common import read_table, staged, texts

MASKS = ("1111", "11101", "11011", "10111")
MIN_WORDS = 5
SIMILARITY = 0.8
# So many words in common are no coincidence, however long the item is.
LONG_WORDS = 13
# Words that may be added or dropped between two parts of an overlap.
MOVED_WORDS = 8
NO_WORD = r"[^\p{L}\p{N}]+"
BROADCAST_SEEDS = 1_000_000
BROADCAST_IDS = 5_000_000


def words(text: str) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.col(text)), NO_WORD), "")


def _seeds(rows: DataFrame, key: str) -> DataFrame:
    """``key, at, seed``: one hash per mask and word position of ``rows`` (``key``, ``words``)."""
    at = rows.where(F.size("words") >= MIN_WORDS).select(
        key, "words", F.explode(F.sequence(F.lit(0), F.size("words") - min(map(len, MASKS)))).alias("at"))
    hashes = [F.xxhash64(F.lit(i), *(F.get("words", F.col("at") + k) for k, used in enumerate(mask) if used == "1"))
              for i, mask in enumerate(MASKS)]
    return at.select(key, "at", F.explode(F.array(*hashes)).alias("seed"))


def _overlap(places: Column, similarity: float) -> Column:
    """``same, length, start``, the last two negative, of the overlap with most equal words.

    ``places`` has, per word of an item, its place in the document or null.  The
    overlap grows word by word and begins anew once less than ``similarity`` of it is equal.
    """
    best = "struct<same:int,length:int,start:int>"
    nothing = F.struct(F.lit(None).cast("int").alias("start"), F.lit(0).alias("same"), F.lit(0).alias("length"),
                       F.lit(None).cast(best).alias("best"))

    def grow(overlap: Column, place: Column) -> Column:
        start = F.least(overlap["start"], place)
        same, length = overlap["same"] + place.isNotNull().cast("int"), overlap["length"] + 1
        now = F.struct(same.alias("same"), (-length).alias("length"), (-start).alias("start"))
        return F.when(same >= similarity * length - 1e-9, F.struct(
            start.alias("start"), same.alias("same"), length.alias("length"),
            F.greatest(overlap["best"], now).alias("best"))).otherwise(F.struct(
                F.lit(None).cast("int").alias("start"), F.lit(0).alias("same"), F.lit(0).alias("length"),
                overlap["best"].alias("best")))

    return F.aggregate(places, nothing, grow, lambda overlap: overlap["best"])


def with_ids(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose id is in ``found``, by a broadcast of the ids unless they are very many."""
    ids = found.select("doc_id").distinct()
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", "left_semi")


def short_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame | None:
    """The columns of :func:`leaks` for items of fewer than ``MIN_WORDS`` words that are a line of a document.

    None if the benchmark has no such items, so that no text is read for them.
    """
    items = staged(benchmark.select("item_id", words("text").alias("item"))
                   .where(F.col("item_id").isNotNull() & F.size("item").between(1, MIN_WORDS - 1)).distinct(), "short-items")
    count = items.count()
    if not count:
        return None
    split = texts(docs).where("doc_id is not null").select("doc_id", F.split("text", "\n").alias("lines"))
    lines = split.select("doc_id", "lines", F.posexplode("lines").alias("line", "text")).withColumn("item", words("text"))
    start = F.size(F.array_remove(F.split(F.lower(F.array_join(F.slice("lines", F.lit(1), F.col("line")), "\n")), NO_WORD), ""))
    return (lines.join(F.broadcast(items) if count <= BROADCAST_SEEDS else items, "item")
            .groupBy("doc_id", "item_id", F.size("item").alias("item_words")).agg(F.min(start).alias("start_word"))
            .select("doc_id", "item_id", "start_word", "item_words", F.col("item_words").alias("same_words"),
                    F.lit(1.0).alias("similarity")))


def leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, item_id, start_word, item_words, same_words, similarity`` of every leaked item.

    An item is leaked if the document repeats ``similarity`` of its words, or
    ``LONG_WORDS`` of them, in an overlap of which at least ``similarity`` is equal.
    Words may be replaced, added or dropped inside the overlap; the best one is
    reported with the share of its words that are equal.  An item of fewer than five
    words is leaked if it is a whole line, so one of several lines never is.  Rows of one id count as one document; null
    and empty texts and rows without an id are left out.
    """
    items = (benchmark.select("item_id", words("text").alias("item"))
             .where((F.size("item") >= MIN_WORDS) & F.col("item_id").isNotNull()))
    seeds = staged(_seeds(items.withColumnRenamed("item", "words"), "item_id").distinct()
                   .join(items.select("item_id", F.size("item").alias("item_words")).distinct(), "item_id")
                   .select("seed", "item_id", F.col("at").alias("item_at"), "item_words"), "benchmark-seeds")
    if seeds.count() <= BROADCAST_SEEDS:
        seeds = F.broadcast(seeds)
    # With one word in five replaced, at least half of an overlap's windows still hit; a third is asked for.
    longest = math.ceil(LONG_WORDS / similarity)
    enough = F.greatest(F.lit(1), F.expr(f"(least(item_words, {longest}) - 4) div 3"))
    documents = texts(docs).where("doc_id is not null").select("doc_id", words("text").alias("words"))
    near = Window.partitionBy("doc_id", "item_id").orderBy("shift").rangeBetween(-MOVED_WORDS, MOVED_WORDS)
    aligned = staged(_seeds(documents, "doc_id").join(seeds, "seed")
                     .groupBy("doc_id", "item_id", "item_words", (F.col("at") - F.col("item_at")).alias("shift"))
                     .agg(F.count("*").alias("hits"), F.min("item_at").alias("first"), F.max("item_at").alias("last"))
                     .withColumn("near_hits", F.sum("hits").over(near))
                     .withColumn("near", F.collect_list(F.struct("shift", "first", "last")).over(near))
                     .where(F.col("near_hits") >= enough).select("doc_id", "item_id", "shift", "near"), "benchmark-hits")

    # Only documents with hits are shuffled to be verified.
    documents = with_ids(texts(docs), aligned).select("doc_id", words("text").alias("words"))

    def equal(k: Column, shift: Column) -> Column:
        return F.get("item", k) == F.when(k + shift >= 0, F.get("words", k + shift))

    def place(k: Column) -> Column:
        """Where the document has word ``k`` of the item, by a shift with hits around that word."""
        fits = F.filter("near", lambda n: k.between(n["first"] - MIN_WORDS, n["last"] + 2 * MIN_WORDS) & equal(k, n["shift"]))
        return F.when(equal(k, F.col("shift")), k + F.col("shift")).otherwise(k + F.get(fits, F.lit(0))["shift"])

    size, every = F.size("item"), F.sequence(F.lit(0), F.size("item") - 1)
    in_place = F.size(F.filter(every, lambda k: equal(k, F.col("shift"))))
    whole = F.when(in_place >= similarity * size - 1e-9, F.struct(
        in_place.alias("same"), (-size).alias("length"), (-F.greatest("shift", F.lit(0))).alias("start")))
    compared = (documents.join(aligned.join(items, "item_id"), "doc_id")
                .select("doc_id", "item_id", size.alias("item_words"), whole.alias("whole"), F.transform(every, place).alias("places"))
                .select("doc_id", "item_id", "item_words", F.greatest(
                    "whole", _overlap(F.col("places"), similarity), _overlap(F.reverse("places"), similarity)).alias("overlap"))
                .where(F.col("overlap.same") >= F.least(similarity * F.col("item_words") - 1e-9, F.lit(LONG_WORDS))))
    best = F.max(F.struct("overlap", "item_words")).alias("best")
    overlaps = compared.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("best.overlap.start")).alias("start_word"), "best.item_words",
        F.col("best.overlap.same").alias("same_words"),
        (F.col("best.overlap.same") / -F.col("best.overlap.length")).alias("similarity"))
    short = short_leaks(docs, benchmark)
    return overlaps if short is None else overlaps.unionByName(short)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that documents contain, to keep evaluation honest."""
    return leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
