"""Token ids as length-delimited binary records, with an index for shuffled reads.

A file is a run of frames, one per document:

    length of the data     unsigned 64-bit
    masked checksum of it  unsigned 32-bit
    data                   doc_id (signed 64-bit), then the token ids
    masked checksum of it  unsigned 32-bit

All numbers are little-endian.  The checksum is CRC-32; masking (a rotation by
15 bits and an added constant) keeps checksums of data that itself holds
checksums apart.  Ids take two bytes each if the vocabulary allows it.  The
index, a Parquet table, has the file, offset and size of every frame.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equiscreen.llm.common import file_system, map_slices, read_table, staged, texts
from equiscreen.llm.tokens import broadcast_model, encoder
from equiscreen.session import run_dir, ship_package

NO_ID = -2**63
ROWS_PER_FILE = 100_000
INDEX = "doc_id long, file string, offset long, size long, n_tokens long, part int, before long"
END_ID = 2
_MASK_ADDED = 0xA282EAD8


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + _MASK_ADDED) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    head = struct.pack("<Q", len(data))
    return head + struct.pack("<I", masked_crc(head)) + data + struct.pack("<I", masked_crc(data))


def unframe(record: bytes) -> bytes:
    """The data of one frame; a damaged frame raises ``ValueError``."""
    size, head_crc = struct.unpack_from("<QI", record) if len(record) >= 16 else (0, -1)
    data = record[12:12 + size]
    if masked_crc(record[:8]) != head_crc or len(record) != size + 16 \
            or struct.unpack_from("<I", record, 12 + size)[0] != masked_crc(data):
        raise ValueError("damaged record")
    return data


def write_records(docs: DataFrame, out_dir: str, tokenizer_path: str, end_id: int = END_ID,
                  partitions: int | None = None) -> DataFrame:
    """Encode every text, write the records in ascending ``doc_id`` order, return the index.

    Null and empty texts hold only the end id; rows without an id come first and
    are stored under the smallest number.  Repeated rows each get a record.  Each attempt of a task writes a file of
    its own and the index names the files of the attempts that succeeded, so
    retried tasks never mix.  ``start`` counts the ids of all documents before a
    record.  ``out_dir`` must be reachable from every executor through pyarrow.
    """
    spark = docs.sparkSession
    ship_package(spark)
    model = broadcast_model(spark, tokenizer_path)
    partitions = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-docs.count() // ROWS_PER_FILE))

    def write(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        part, before, offset, out = TaskContext.get().partitionId(), 0, 0, None
        width = "<u2" if max(encoder(model.value).vocabulary_size, end_id + 1) <= 2**16 else "<u4"
        store, folder = file_system(out_dir)
        name = f"part-{part:05d}-{uuid.uuid4().hex}.{width[1:]}.rec"
        try:
            for batch in batches:
                for first in range(0, batch.num_rows, 64):
                    rows = batch.slice(first, 64)
                    index = {c: [] for c in ("doc_id", "offset", "size", "n_tokens", "before")}
                    if out is None:
                        store.create_dir(folder, recursive=True)
                        out = store.open_output_stream(f"{folder}/{name}")
                    for doc_id, ids in zip(rows.column("doc_id").to_pylist(),
                                           encoder(model.value).encode(rows.column("text").to_pylist())):
                        ids = np.append(np.frombuffer(ids, "<u4"), np.uint32(end_id))
                        record = frame(struct.pack("<q", NO_ID if doc_id is None else doc_id) + ids.astype(width).tobytes())
                        out.write(record)
                        for c, value in zip(index, (doc_id, offset, len(record), len(ids), before)):
                            index[c].append(value)
                        offset, before = offset + len(record), before + len(ids)
                    n = rows.num_rows
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(index["doc_id"], pa.int64()), "file": [name] * n, "offset": index["offset"],
                        "size": index["size"], "n_tokens": index["n_tokens"],
                        "part": pa.array([part] * n, pa.int32()), "before": index["before"]})
        finally:
            if out is not None:
                out.close()

    # Rows of one id may spread over several files.
    numbered = texts(docs).withColumn("row", F.monotonically_increasing_id())
    ordered = numbered.repartitionByRange(partitions, "doc_id", "row").sortWithinPartitions("doc_id", "row").drop("row")
    index = staged(ordered.mapInArrow(write, INDEX), "record-index")
    # One row per file; the running sum over them is as small as the number of partitions.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = (index.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
             .select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("in_earlier_files")))
    return (index.join(files, "part").withColumn("start", F.col("in_earlier_files") + F.col("before"))
            .drop("in_earlier_files", "before", "part"))


def read_records(index: DataFrame, out_dir: str) -> DataFrame:
    """Read the indexed records, in any order, and check them: ``doc_id, start, ids``.

    The index can be filtered, sampled or shuffled first; only the rows' own
    byte ranges are read.  A record of another document than the index says is an error.
    """
    def read(batch):
        store, folder = file_system(out_dir)
        out = {"doc_id": [], "start": batch.column("start").to_pylist(), "ids": []}
        name = source = None
        for doc_id, file, offset, size in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "file", "offset", "size"))):
            if file != name:
                name, source = file, store.open_input_file(f"{folder}/{file}")
            source.seek(offset)
            data = unframe(source.read(size))
            stored, = struct.unpack_from("<q", data)
            if stored != (NO_ID if doc_id is None else doc_id):
                raise ValueError(f"the record at {file}:{offset} isn't that of document {doc_id}")
            out["doc_id"].append(None if stored == NO_ID else stored)
            out["ids"].append(np.frombuffer(data[8:], "<" + file.split(".")[-2]).astype("<u4").tobytes())
        return out

    return map_slices(index.select("doc_id", "file", "offset", "size", "start"), read,
                      "doc_id long, start long, ids binary", rows=256)


def token_record_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all ``documents`` as token records, read the files back, return a digest per document."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    out_dir = run_dir(spark, "token-records")
    records = read_records(write_records(read_table(spark, data_dir, "documents"), out_dir, path), out_dir)
    return records.select("doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                          F.crc32("ids").alias("ids_crc32"))
