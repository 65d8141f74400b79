from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from equiscreen.llm.records import frame, read_records, unframe, write_records


def test_files_return_every_text_in_order(odd_documents, odd_rows, tokenizer_path, tmp_path):
    index = write_records(odd_documents, str(tmp_path), tokenizer_path, end_id=2, partitions=3)
    rows = read_records(index, str(tmp_path)).collect()
    whole = Tokenizer.from_file(tokenizer_path)
    expected = sorted(((i is not None, i or 0, [*whole.encode(t or "", add_special_tokens=False).ids, 2]) for i, t, *_ in odd_rows),
                      key=lambda r: r[:2])
    found = sorted(rows, key=lambda r: r.start)
    assert [r.doc_id for r in found] == [i if known else None for known, i, _ in expected]
    start = 0
    for r in found:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == start
        start += len(ids)
        assert (r.doc_id is not None, r.doc_id or 0, ids) in expected
    files = {r.file for r in index.select("file").collect()}
    assert files == {p.name for p in tmp_path.iterdir()}
    one = read_records(index.where("doc_id = 7"), str(tmp_path)).collect()
    assert len(one) == 1 and one[0].ids == next(r.ids for r in rows if r.doc_id == 7)


def test_swapped_index_rows_are_noticed(spark, tokenizer_path, tmp_path):
    docs = spark.createDataFrame([(i, "one two"[:i]) for i in range(5)], "doc_id long, text string")
    index = write_records(docs, str(tmp_path), tokenizer_path, partitions=1)
    swapped = index.withColumn("doc_id", F.when(F.col("doc_id") == 3, 4).when(F.col("doc_id") == 4, 3).otherwise(F.col("doc_id")))
    assert read_records(swapped.where("doc_id < 3"), str(tmp_path)).count() == 3
    with pytest.raises(Exception, match="isn't that of document"):
        read_records(swapped, str(tmp_path)).collect()


def test_damage_is_noticed():
    record = frame(b"some data")
    assert unframe(record) == b"some data"
    for place in range(len(record)):
        damaged = bytearray(record)
        damaged[place] ^= 4
        with pytest.raises(ValueError):
            unframe(bytes(damaged))
    with pytest.raises(ValueError):
        unframe(record[:7])


def test_no_documents(no_documents, tokenizer_path, tmp_path):
    assert read_records(write_records(no_documents, str(tmp_path), tokenizer_path), str(tmp_path)).count() == 0
