"""Packing of documents into sequences of a fixed number of tokens.

Sum-of-squares packing places each piece so that the sum, over all residual
gaps, of the squared number of open sequences with that gap becomes smallest.
It avoids many sequences with the same hard-to-fill gap, so few tokens of
padding remain.  The rule needs only the counts per gap, never the tokens.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscreen.llm.common import map_slices, read_table, staged, texts
from equiscreen.llm.tokens import ID_BYTES, broadcast_model, encoder

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 8192
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int = 0,
                 sequence_tokens: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Token ids of each document followed by ``end_id``, cut where they exceed a sequence.

    Only the first piece of a cut document is shorter than a sequence.  Null
    and empty texts give one piece that holds the end id.  ``ids`` (little-endian
    unsigned 32-bit) is null unless ``keep_ids``.
    """
    model = broadcast_model(docs.sparkSession, tokenizer_path)
    end = int(end_id).to_bytes(ID_BYTES, "little")

    def cut(batch):
        out = {name: [] for name in ("doc_id", "piece", "start", "length", "ids_crc32", "ids")}
        encoded = encoder(model.value).encode(batch.column("text").to_pylist())
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded):
            ids += end
            total, start = len(ids) // ID_BYTES, 0
            stop = total % sequence_tokens or sequence_tokens
            piece = 0
            while start < total:
                part = ids[start * ID_BYTES:stop * ID_BYTES]
                for name, value in (("doc_id", doc_id), ("piece", piece), ("start", start), ("length", stop - start),
                                    ("ids_crc32", zlib.crc32(part)), ("ids", part if keep_ids else None)):
                    out[name].append(value)
                start, stop, piece = stop, stop + sequence_tokens, piece + 1
        return out

    return map_slices(texts(docs), cut, PIECES)


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length, placed in the given order.

    Using an open sequence with gap g for a piece of s tokens changes the sum of
    squares by 2 - 2 N(g) + 2 N(g - s); a new one counts as 1 + 2 N(capacity - s).
    Full sequences don't count.
    """
    count = np.zeros(capacity + 1)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    number, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened = 0
    for i, size in enumerate(map(int, lengths)):
        change = 2 - 2 * count[size:] + 2 * count[:capacity + 1 - size]
        change[0] -= 1
        change[:-1][count[size:capacity] == 0] = np.inf
        change[-1] = 1 + 2 * count[capacity - size] if size < capacity else 0
        gap = size + int(change.argmin())
        if gap == capacity:
            number[i], opened = opened, opened + 1
        else:
            number[i] = waiting[gap].pop()
            count[gap] -= 1
        offset[i] = capacity - gap
        if gap > size:
            waiting[gap - size].append(number[i])
            count[gap - size] += 1
    return number, offset


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece`` and ``length``.

    ``pieces`` must be a written table.  Random groups of about ``group_pieces`` rows,
    whatever their ids, are packed independently, longest first: a group is large enough to fill its sequences within half a
    percent, and the number of groups grows with the input.  Pieces as long as
    a sequence need no partner.  Repeated rows are packed like any other.
    """
    groups = max(1, -(-pieces.count() // group_pieces))
    keyed = pieces.withColumn("sequence_id", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        number, offset = sum_of_squares(group["length"].to_numpy(), sequence_tokens)
        return group.assign(sequence_id=group["sequence_id"] * 2**32 + number, offset=offset)

    return keyed.groupBy("sequence_id").applyInPandas(place, keyed.withColumn("offset", F.lit(0).cast("long")).schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 0,
                   sequence_tokens: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Place of every piece of every document in sequences of at most ``sequence_tokens`` tokens."""
    pieces = token_pieces(docs, tokenizer_path, end_id, sequence_tokens, keep_ids)
    return pack(staged(pieces, "token-pieces"), sequence_tokens)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the whole ``documents`` table into sequences of 2048 tokens, to train without padding."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, data_dir, "documents"), path).drop("ids")
