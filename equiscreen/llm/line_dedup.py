"""Removal of passages that documents repeat from earlier documents.

Every line, and every sentence inside a line, is a unit.  Runs of neighbouring
units are hashed; of a few words on, hardly any run is shared by chance.  Each run
that more than one document holds is linked to the first one that holds it: as many
links as runs, however many documents share a passage.  The links pair a document
with earlier ones, and each pair is aligned by patience diff, that is by the longest
series of common runs in the same order, which also finds passages where the earlier
document has lines in between.  What was moved is aligned again on its own, if it is
long enough to be a passage.  The aligned blocks are cut from the later document.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscreen.llm.common import map_slices, read_table, staged, texts

RARE_WORDS = 4
BLOCK_WORDS = 10
# Up to the end of a line or of a sentence; the last match of a text is empty.
_FULL = "\u3002\uff01\uff1f\uff61\u0964\u061f\u06d4"
_END = rf"\n|[.!?] |[{_FULL}][\u300d\u300f\u201d\uff09]*"
_PART = re.compile(rf"[^\n.!?{_FULL}]*(?:[.!?](?! )[^\n.!?{_FULL}]*)*(?:{_END}|\Z)")
# Thai, Lao, Burmese and Khmer put spaces between sentences; Chinese and Japanese need none at all.
_SPACED_SENTENCES = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff"
_UNSPACED = re.compile(f"[{_SPACED_SENTENCES}\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
_UNSPACED_PART = re.compile(rf"(?:[^\n.!? {_FULL}]|(?<![{_SPACED_SENTENCES}]) |[.!?](?! ))*"
                            rf"(?:{_END}|(?<=[{_SPACED_SENTENCES}]) |\Z)")
UNSPACED_LETTERS = 2
# An odd number and its inverse modulo 2**64, and one to tell repeats apart.
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
TIMES = np.uint64(0xC2B2AE3D27D4EB4F)
RUNS = "doc_id long, digest long, run long, at int, after int"


def units(text: str | None) -> list[tuple[str, int, str]]:
    """The text cut into units, each with its number of words and its words alone; joined, the units are the text.

    Where a script has no spaces between words, ``UNSPACED_LETTERS`` letters count
    as a word.  Blank parts belong to the next unit, or at the end to the last one.
    """
    text = text or ""
    unspaced = not text.isascii() and _UNSPACED.search(text) is not None
    found, blank = [], ""
    for part in (_UNSPACED_PART if unspaced else _PART).findall(text):
        split = part.split()
        words = len(split)
        if unspaced:
            words = max(words, len(_UNSPACED.findall(part)) // UNSPACED_LETTERS)
        if words:
            found.append((blank + part, words, " ".join(split)))
            blank = ""
        else:
            blank += part
    if blank:
        last, words, alone = found.pop() if found else ("", 0, "")
        found.append((last + blank, words, alone))
    return found


def runs(offsets: np.ndarray, block_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of units to look up in other documents: their first units, and the units after their last.

    ``offsets`` has the number of words before each unit, and of all.  The runs are the
    shortest ones of ``block_words`` words that begin or end at a unit, which
    together cover any longer passage, and the shortest ones of ``RARE_WORDS``.
    """
    every, size = np.arange(len(offsets)), len(offsets)
    pairs = [(every, np.searchsorted(offsets, offsets + least)) for least in (RARE_WORDS, block_words)]
    pairs.append((np.searchsorted(offsets, offsets - block_words, "right") - 1, every))
    return np.divmod(np.unique(np.concatenate([first[ok] * size + after[ok] for first, after in pairs
                                               for ok in [(first >= 0) & (after < size)]])), size)


def times_before(keys: np.ndarray) -> np.ndarray:
    """How often each key occurs earlier in ``keys``."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    earlier = np.empty(len(keys), np.uint64)
    earlier[order] = np.arange(len(keys)) - np.searchsorted(ordered, ordered)
    return earlier


def run_hashes(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per run of units, with the number of words before it and up to its end.

    A run's hash is a polynomial in the hashes of its units.  A run shorter than a
    block that a document repeats counts as another run each time.
    """
    from xxhash import xxh3_64_intdigest

    def hashes(rows):
        names = ("doc_id", "digest", "run", "at", "after")
        found = {name: [np.empty(0, np.int64)] for name in names}
        for doc_id, text in zip(rows.column("doc_id").to_pylist(), rows.column("text").to_pylist()):
            parts = units(text)
            offsets = np.cumsum([0, *(words for _, words, _ in parts)])
            first, after = runs(offsets, block_words)
            powers = BASE ** np.arange(len(offsets), dtype=np.uint64)
            keys = np.array([0, *(xxh3_64_intdigest(alone.encode()) for *_, alone in parts)], np.uint64)
            sums = np.cumsum(keys * powers[::-1], dtype=np.uint64)
            # The same units give the same number wherever they stand.
            run = (sums[after] - sums[first]) * INVERSE ** (len(parts) - after).astype(np.uint64)
            short = offsets[after] - offsets[first] < block_words
            run[short] += (times_before(run[short]) + np.uint64(1)) * TIMES
            digest = _signed(xxh3_64_intdigest((text or "").encode()))
            for name, values in zip(names, (np.full(len(run), doc_id), np.full(len(run), digest), run.view(np.int64),
                                            offsets[first], offsets[after])):
                found[name].append(values)
        return {name: np.concatenate(values) for name, values in found.items()}

    return map_slices(texts(docs).where("doc_id is not null"), hashes, RUNS)


def _signed(number: int) -> int:
    return number - 2**64 if number >= 2**63 else number


def in_order(places: list[int]) -> list[int]:
    """Indexes of a longest increasing subsequence (patience sorting)."""
    tops, piles, before = [], [], []
    for i, place in enumerate(places):
        pile = bisect_left(tops, place)
        before.append(piles[pile - 1] if pile else -1)
        tops[pile:pile + 1] = [place]
        piles[pile:pile + 1] = [i]
    run, i = [], piles[-1] if piles else -1
    while i >= 0:
        run.append(i)
        i = before[i]
    return run[::-1]


def blocks(shared: list[dict], block_words: int = BLOCK_WORDS) -> list[tuple[int, int]]:
    """Passages, (words before, words up to the end), that earlier documents hold.

    ``shared`` has, per shared run, its place here (``at``, ``after``), and the
    document and place (``first_doc``, ``first_digest``, ``first_at``) of its
    first holder.
    """
    pairs, held = defaultdict(list), []
    for row in sorted(shared, key=lambda r: (r["at"], r["after"])):
        pairs[row["first_doc"], row["first_digest"]].append((row["at"], row["after"], row["first_at"]))
    for pair in pairs.values():
        aligned = set(in_order([place for *_, place in pair]))
        held += [(at, after) for i, (at, after, _) in enumerate(pair) if i in aligned or after - at >= block_words]
    found: list[list[int]] = []
    for at, after in sorted(held):
        if found and found[-1][1] >= at:
            found[-1][1] = max(found[-1][1], after)
        else:
            found.append([at, after])
    return [(at, after) for at, after in found if after - at >= block_words]


def repeated_blocks(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``doc_id, digest, cuts``: blocks of at least ``block_words`` words that earlier documents hold."""
    rows = staged(run_hashes(docs, block_words), "run-hashes")
    first = F.min(F.struct("doc_id", "digest", "at")).alias("first")
    holders = staged(rows.groupBy("run").agg(first, F.max(F.struct("doc_id", "digest")).alias("last"))
                     .where("first.doc_id <> last.doc_id or first.digest <> last.digest")
                     .select("run", F.col("first.doc_id").alias("first_doc"), F.col("first.digest").alias("first_digest"),
                             F.col("first.at").alias("first_at")), "shared-runs")
    shared = (rows.join(holders, "run").where("doc_id <> first_doc or digest <> first_digest")
              .groupBy("doc_id", "digest")
              .agg(F.collect_set(F.struct("at", "after", "first_doc", "first_digest", "first_at")).alias("shared")))

    def align(batch):
        found = [[{"first": a, "after": b} for a, b in blocks(s, block_words)] for s in batch.column("shared").to_pylist()]
        return {"doc_id": batch.column("doc_id"), "digest": batch.column("digest"), "cuts": found}

    return map_slices(shared, align, "doc_id long, digest long, cuts array<struct<first:int,after:int>>").where("size(cuts) > 0")


def without_blocks(text: str, found: list[dict]) -> tuple[str, int]:
    """The text without the units inside the given blocks, and the number of words removed."""
    kept, at, left = [], 0, sorted((block["first"], block["after"]) for block in found)
    for unit, words, _ in units(text):
        while left and left[0][1] <= at:
            left.pop(0)
        if not left or at < left[0][0]:
            kept.append(unit)
        at += words
    return "".join(kept), sum(block["after"] - block["first"] for block in found)


def cut_repeats(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` without the passages that a document with a smaller id holds; ``removed_words`` counts them.

    All rows and columns stay, but for an earlier ``removed_words``; a copy keeps an
    empty text.  Null texts and rows without an id are left as they are, and repeated
    rows count as one document.
    """
    from xxhash import xxh3_64_intdigest

    cuts = staged(repeated_blocks(docs, block_words), "repeated-blocks")

    @F.pandas_udf("long")
    def digest(text: pd.Series) -> pd.Series:
        return text.map(lambda t: _signed(xxh3_64_intdigest((t or "").encode())))

    @F.pandas_udf("text string, removed_words int")
    def cut(text: pd.Series, cuts: pd.Series) -> pd.DataFrame:
        kept = [(whole, 0) if found is None else without_blocks(whole, found) for whole, found in zip(text, cuts)]
        return pd.DataFrame(kept, columns=["text", "removed_words"])

    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), digest("text").alias("of"))
    joined = rows.join(cuts, (rows["id"] == cuts["doc_id"]) & (rows["of"] == cuts["digest"]), "left")
    changed = joined.select("row", cut("row.text", "cuts").alias("cut"))
    return changed.select(*(F.col("cut.text").alias(c) if c == "text" else F.col("row")[c].alias(c)
                            for c in docs.columns if c != "removed_words"), "cut.removed_words")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages they repeat, so that training sees each passage once."""
    return cut_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
