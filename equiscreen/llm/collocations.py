"""Collocations: phrases whose words stand together more often than by chance.

Phrase counts come from suffix trees cut off at the longest phrase.  Each position
of a text gives one suffix, the words from there on.  Word prefixes are extended
until each one's suffixes fit a memory budget, light prefixes share a group, and
every group builds its subtrees on its own: a leaf holds the count of a suffix,
and a phrase occurs as often as the leaves below its node say.

Suffixes that can't count are cut before they are shuffled: a phrase is at most as
frequent as the words and the runs of two and three words in it.  Two bitmaps of
fixed size tell which are frequent.  They are keyed by hash and may let a rare one
pass, which costs a little work; all counts are exact.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equiscreen.llm.common import read_table, staged
from equiscreen.session import ship_package

NO_LANGUAGE = "und"
BITMAP_BITS = 27
BLOCK_BYTES = 8_000_000
GROUP_LEAVES = 200_000
# Words are kept as UTF-8, where no byte of another character looks like one of these.
_LOWER = bytes(range(256)).lower()
_TOKEN = re.compile(b"[^ \t.,;:!?\n-\r]+|[.,;:!?\n-\r]")
_PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"


def word_blocks(batches):
    """``lang, words, ids`` of blocks of documents: different words and each token's place among them, -1 at ends.

    A block holds documents of one language up to about ``BLOCK_BYTES`` bytes.
    """
    import pyarrow as pa

    waiting: dict[str, list] = {}
    held = 0

    def blocks():
        for lang, parts in waiting.items():
            tokens = pa.chunked_array(parts).combine_chunks().dictionary_encode()
            words, ids = tokens.dictionary, tokens.indices.to_numpy().astype(np.int64)
            ends = np.flatnonzero([len(w) == 1 and w in _PIECE_ENDS for w in words.to_pylist()])
            ids[np.isin(ids, ends)] = -1
            yield lang, words, ids

    for batch in batches:
        for lang, text in zip(batch.column("lang"), batch.column("text")):
            text = text.as_py()
            waiting.setdefault(lang.as_py(), []).append(pa.array([*_TOKEN.findall(text.translate(_LOWER)), b"."], pa.large_binary()))
            held += len(text)
            if held >= BLOCK_BYTES:
                yield from blocks()
                waiting, held = {}, 0
    yield from blocks()


def hashes(lang: str, words) -> np.ndarray:
    """Spark's ``xxhash64(lang, word)`` of each word."""
    import xxhash

    seed = xxhash.xxh64_intdigest(lang.encode(), seed=42)
    return np.fromiter((xxhash.xxh64_intdigest(w, seed=seed) for w in words.to_pylist()), np.uint64, len(words))


def bitmap(buckets: DataFrame) -> np.ndarray:
    """Bits of all rows' ``bucket`` numbers, below ``2**BITMAP_BITS``, in 16 MB."""
    rows = (buckets.groupBy(F.shiftright("bucket", 6).alias("place"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(bucket & 63 as int))")).alias("bits")).toArrow())
    found = np.zeros(1 << BITMAP_BITS - 6, np.int64)
    found[rows.column("place").to_numpy()] = rows.column("bits").to_numpy()
    return found.view(np.uint8)


def bucket(keys: np.ndarray) -> np.ndarray:
    return (keys & np.uint64((1 << BITMAP_BITS) - 1)).astype(np.int32)


def among(bits: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    return (bits[buckets >> 3] >> (buckets & 7).astype(np.uint8) & 1).astype(bool)


def runs(lang: str, words, ids: np.ndarray, frequent_words: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Where two and where three frequent words follow each other, with the buckets of these runs."""
    known = hashes(lang, words)
    usable = np.append(among(frequent_words, bucket(known)), False)[ids]
    found, at = [], np.flatnonzero(usable[:-1])
    key = known[ids[at]]
    for length in (2, 3):
        longer = usable[np.minimum(at + length - 1, len(ids) - 1)]
        at, key = at[longer], key[longer]
        key = (key ^ key >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + known[ids[at + length - 1]]
        found.append((at, bucket(key ^ key >> np.uint64(32))))
    return found


def as_string(words):
    return words.cast("large_string", safe=False).cast("string")


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang, phrase, f``: occurrences of every single word."""
    def count(batches):
        import pyarrow as pa

        for lang, words, ids in word_blocks(batches):
            found = np.bincount(ids[ids >= 0], minlength=len(words))
            used = np.flatnonzero(found)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(used), pa.string()), "phrase": as_string(words.take(used)), "f": found[used]})

    return docs.mapInArrow(count, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def leaves(docs: DataFrame, words: DataFrame, most_words: int, min_count: int) -> DataFrame:
    """``lang, suffix, n``: suffixes of two to ``most_words`` words with their counts.

    A suffix ends before a run of two or three words that is too rare for any phrase.
    """
    sc = docs.sparkSession.sparkContext
    key = F.xxhash64("lang", "phrase")
    known = sc.broadcast(bitmap(words.select(F.pmod(key, F.lit(1 << BITMAP_BITS)).alias("bucket"))))

    def count_runs(batches):
        import pyarrow as pa

        for lang, block, ids in word_blocks(batches):
            for _, buckets in runs(lang, block, ids, known.value):
                buckets, counts = np.unique(buckets, return_counts=True)
                yield pa.RecordBatch.from_pydict({"bucket": buckets, "n": counts.astype(np.int32)})

    # Runs that share a bucket add up, so no frequent one is missed.
    frequent = (docs.mapInArrow(count_runs, "bucket int, n int").groupBy("bucket").agg(F.sum("n").alias("n"))
                .where(F.col("n") >= min_count))
    linked = sc.broadcast(bitmap(frequent))

    def cut(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        for lang, block, ids in word_blocks(batches):
            follows = np.zeros((2, len(ids) + most_words), bool)
            for frequent, (at, buckets) in zip(follows, runs(lang, block, ids, known.value)):
                frequent[at[among(linked.value, buckets)]] = True
            at = np.flatnonzero(follows[0])
            ids = np.append(ids, np.full(most_words, -1))
            members, going = [ids[at]], np.ones(len(at), bool)
            # Equal suffixes get equal numbers, one word at a time.
            number = members[0]
            for offset in range(1, most_words):
                going = going & (follows[0][at] if offset == 1 else follows[1][at + offset - 2])
                members.append(np.where(going, ids[at + offset], -1))
                number = np.unique(number * (len(block) + 1) + members[-1] + 1, return_inverse=True)[1]
            _, example, counts = np.unique(number, return_index=True, return_counts=True)
            parts = [block.take(pa.array(m[example], mask=m[example] < 0)) for m in members]
            text = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary()), null_handling="skip")
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(example), pa.string()), "suffix": as_string(text), "n": counts})

    return (docs.mapInArrow(cut, "lang string, suffix string, n long").groupBy("lang", "suffix").agg(F.sum("n").alias("n")))


def grouped(suffixes: DataFrame, most_words: int, group_leaves: int) -> DataFrame:
    """Add ``prefix_words`` and ``group``: prefixes with their suffixes, within the budget.

    A prefix with more than a quarter of the budget is extended by a word.  The
    others are spread over groups that hold half the budget on average.
    """
    prefixes = F.explode(F.transform(F.sequence(F.lit(1), F.lit(most_words - 1)),
                                     lambda d: F.struct(d.alias("depth"), F.expr("suffix").alias("suffix"))))
    heavy = (suffixes.select("lang", prefixes.alias("p"))
             .select("lang", "p.depth", F.expr("substring_index(p.suffix, ' ', p.depth)").alias("prefix"))
             .groupBy("lang", "depth", "prefix").count().where(F.col("count") > group_leaves // 4))
    heavy = staged(heavy.select("lang", "depth", "prefix"), "heavy-prefixes")
    words = F.lit(1)
    for depth in range(1, most_words):
        found = heavy.where(F.col("depth") == depth).select(F.col("lang").alias("l"), F.col("prefix"), F.lit(1).alias(f"heavy_{depth}"))
        same = (F.col("lang") == F.col("l")) & (F.substring_index("suffix", " ", depth) == F.col("prefix"))
        suffixes = suffixes.join(found, same, "left").drop("l", "prefix")
        words = words + F.coalesce(f"heavy_{depth}", F.lit(0))
    groups = max(1, -(-2 * suffixes.count() // group_leaves))
    return (suffixes.withColumn("prefix_words", words)
            .withColumn("group", F.pmod(F.xxhash64("lang", F.expr("substring_index(suffix, ' ', prefix_words)")), F.lit(groups)))
            .select("lang", "suffix", "n", "prefix_words", "group"))


def subtrees(leaves, most_words: int, min_count: int):
    """Phrases of the subtrees over one group of leaves, with the totals of the leaves below them.

    Nodes above the group's own prefixes are partial and stay, whatever their total.
    """
    import pyarrow as pa

    langs, suffixes = leaves.column("lang").to_pylist(), leaves.column("suffix").to_pylist()
    order = sorted(range(len(langs)), key=lambda i: (langs[i], suffixes[i].split(" ")))
    paths = [(langs[i], *suffixes[i].split(" ")) for i in order]
    counts = leaves.column("n").to_numpy()[order]
    own = leaves.column("prefix_words").to_numpy()[order]
    # Number of nodes, the language included, that each leaf shares with the one before.
    shared = [0] + [next((d for d, (a, b) in enumerate(zip(x, y)) if a != b), min(len(x), len(y))) for x, y in zip(paths, paths[1:])]
    length, shared = np.array([len(p) for p in paths]), np.array(shared)
    found = {"lang": [], "phrase": [], "f": []}
    for words in range(2, most_words + 1):
        deep = length > words
        # A node begins where a path that reaches its depth leaves the path before.
        begins = np.flatnonzero(deep & (shared <= words))
        if not len(begins):
            continue
        # Leaves that end above this depth sort before their longer neighbours and add nothing.
        totals = np.add.reduceat(np.where(deep, counts, 0), begins)
        for i in np.flatnonzero((totals >= min_count) | (own[begins] > words)):
            path = paths[begins[i]]
            found["lang"].append(path[0])
            found["phrase"].append(" ".join(path[1:words + 1]))
            found["f"].append(int(totals[i]))
    return pa.Table.from_pydict(found, pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("f", pa.int64())]))


def phrase_counts(docs: DataFrame, most_words: int = 5, min_count: int = 100,
                  group_leaves: int = GROUP_LEAVES) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, f`` of all phrases up to ``most_words`` words that occur ``min_count`` times, and ``lang, n`` of all words.

    Texts are lower-cased in A-Z and split into pieces at punctuation and line
    ends; phrases don't cross them.  A null language counts as ``und``, a null
    text as empty, and repeated rows count each.  Other columns stay out.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
                       F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    every_word = staged(word_counts(docs), "word-counts")
    words = every_word.where(F.col("f") >= min_count)
    suffixes = staged(leaves(docs, words, most_words, min_count), "suffix-leaves")

    def build(leaves):
        return subtrees(leaves, most_words, min_count)

    longer = (grouped(suffixes, most_words, group_leaves).groupBy("group").applyInArrow(build, "lang string, phrase string, f long")
              .groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= min_count))
    return staged(words.union(longer), "phrase-counts"), every_word.groupBy("lang").agg(F.sum("f").alias("n"))


def collocations(docs: DataFrame, most_words: int = 5, min_count: int = 100, top: int = 2000, covered_percent: int = 100) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of count ``a`` is cut in two parts of counts ``l`` and ``r``; of
    ``n`` words, its score is ``1000 * a * n / (l * r)``, rounded down, at the cut
    that gives the lowest one.  A phrase goes if a longer one that holds it has at
    least ``covered_percent`` of its count.  Equal scores are ordered by count, then by phrase.
    """
    counts, totals = phrase_counts(docs, most_words, min_count)
    words = F.split("phrase", " ")
    phrases = counts.select("lang", "phrase", F.col("f").alias("a"), words.alias("words")).where(F.size("words") > 1)

    def part(first: Column, length: Column) -> Column:
        return F.array_join(F.slice("words", first, length), " ")

    size = F.size("words")
    left, right = (counts.select("lang", F.col("phrase").alias(p), F.col("f").alias(c)) for p, c in (("head", "l"), ("tail", "r")))
    exact = "decimal(38,0)"
    score = F.expr(f"cast(cast(1000 * a as {exact}) * n as {exact}) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    scored = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
              .withColumn("head", part(F.lit(1), F.col("k"))).withColumn("tail", part(F.col("k") + 1, size - F.col("k"))).drop("words")
              .join(left, ["lang", "head"]).join(right, ["lang", "tail"]).join(totals, "lang")
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    # Every shorter phrase inside a phrase, with the highest count of a longer one.
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda length: F.transform(
        F.sequence(F.lit(1), size - length + 1), lambda first: part(first, length))))
    covering = (phrases.where(size > 2).select("lang", F.explode(inner).alias("phrase"), "a")
                .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = (scored.join(covering, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a"))))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language, to find boilerplate and to build phrase vocabularies."""
    return collocations(read_table(spark, data_dir, "documents"))
