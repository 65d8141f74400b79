"""Document fingerprints by winnowing.

Every run of ``gram`` characters is hashed.  Each window of ``window`` neighbouring
hashes selects its smallest one, the rightmost of equal ones, and neighbouring
windows mostly agree.  Whatever two texts share in a stretch of at least
``gram + window - 1`` characters therefore gives both a common hash, and its
position says where the stretch lies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 8
WINDOW = 16


def fingerprint(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """Selected hashes of a text in its order: ``array<struct<position int, hash int>>``.

    Positions count code points from 0.  A text shorter than ``gram`` is hashed
    whole, and a text with fewer hashes than ``window`` is one window.  Null and
    empty texts have no hashes.
    """
    text = F.coalesce(text, F.lit(""))
    grams = (F.when(F.char_length(text) >= gram, F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{gram}}}))."), F.lit(1)))
             .when(text != "", F.array(text)).otherwise(F.array().cast("array<string>")))
    # One number holds hash and position, so the smallest is the rightmost smallest hash.
    packed = F.transform(grams, lambda g, i: F.shiftleft(F.hash(g).bitwiseAND(0x7FFFFFFF).cast("long"), 32) - i)

    def wider(smallest: Column, step: Column) -> Column:
        """Minima of windows that reach ``step`` further, each from two windows that overlap or touch."""
        return F.transform(smallest, lambda value, i: F.least(value, F.get(smallest, i + step)))

    steps, covered = [], 1
    while covered < window:
        steps.append(min(covered, window - covered))
        covered += steps[-1]
    if steps:
        # Windows that would reach past the end are left out, unless there is no other.
        whole = F.greatest(F.char_length(text) - (gram + window - 2), F.lit(1))
        packed = F.slice(F.aggregate(F.array(*map(F.lit, steps)), packed, wider), F.lit(1), whole)
    return F.transform(F.array_distinct(packed), _unpack)


def _unpack(packed: Column) -> Column:
    position = F.pmod(-packed, F.lit(2**32))
    return F.struct(position.cast("int").alias("position"), F.shiftright(packed + position, 32).cast("int").alias("hash"))


def likeness(one: Column, other: Column) -> Column:
    """Share of the different hashes of two fingerprints that both hold, from 0 to 1; two empty ones are alike."""
    one, other = one["hash"], other["hash"]
    held = F.size(F.array_distinct(one)) + F.size(F.array_distinct(other))
    return F.when(held == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(one, other)) / held)


def as_text(selected: Column) -> Column:
    """The hashes of a fingerprint in their order, eight hexadecimal digits each."""
    return F.array_join(F.transform(selected, lambda s: F.lpad(F.lower(F.hex(s["hash"])), 8, "0")), "")


def fingerprints(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """``doc_id, fingerprint`` of every row.

    Repeated rows and rows without an id each get their own; other columns,
    whatever their names, stay out.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       fingerprint(F.col("text").cast("string"), gram, window).alias("fingerprint"))
