from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from equiscreen.llm.packing import pack_documents, sum_of_squares
from equiscreen.llm.tokens import WordEncoder


@pytest.mark.parametrize("special_tokens", [True, False])
def test_word_encoder_equals_one_call_per_text(tokenizer_path, prose, special_tokens):
    with open(tokenizer_path, encoding="utf-8") as f:
        encoder = WordEncoder(f.read(), cache_words=500, special_tokens=special_tokens)
    whole = Tokenizer.from_file(tokenizer_path)
    if not special_tokens:
        whole.encode_special_tokens = True
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "\t", "a", "bc", "'s", "'", "1", "23", "é", ".", "!?", "日本", "<|endoftext|>", "\x85", "ab."]
    texts = [prose(s, 200) for s in range(5)] + ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(5000)]
    for first in range(0, len(texts), 50):
        for text, ids in zip(texts[first:first + 50], encoder.encode(texts[first:first + 50])):
            assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_rule_places_where_the_sum_of_squares_is_smallest():
    rng, capacity = random.Random(5), 12
    lengths = [rng.randint(1, capacity) for _ in range(300)]
    number, offset = sum_of_squares(np.array(lengths), capacity)
    used: dict[int, int] = {}

    def squares(levels):
        counts = defaultdict(int)
        for level in levels:
            if level < capacity:
                counts[level] += 1
        return sum(c * c for c in counts.values())

    for size, sequence, at in zip(lengths, number.tolist(), offset.tolist()):
        assert used.get(sequence, 0) == at and at + size <= capacity
        options = [squares([*(u for s, u in used.items() if s != t), used.get(t, 0) + size])
                   for t in [*used, -1] if used.get(t, 0) + size <= capacity]
        used[sequence] = at + size
        assert squares(used.values()) == min(options)


def test_pieces_cover_documents_and_sequences_without_gaps(odd_documents, odd_rows, tokenizer_path):
    rows = pack_documents(odd_documents, tokenizer_path, sequence_tokens=256, keep_ids=True).collect()
    whole = Tokenizer.from_file(tokenizer_path)
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in rows:
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        sequences[r.sequence_id].append((r.offset, r.length))
        documents[r.doc_id].append((r.start, r.piece, bytes(r.ids)))
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 256
    for doc_id in (0, 1, 2, 4, 5, 6, 7):
        text = next(t for i, t, *_ in odd_rows if i == doc_id) or ""
        pieces = sorted(documents[doc_id])
        ids = np.frombuffer(b"".join(p for *_, p in pieces), "<u4").tolist()
        assert ids == whole.encode(text, add_special_tokens=False).ids + [0]
        assert [p for _, p, _ in pieces] == list(range(len(pieces)))
        assert all(len(p) == 4 * 256 for *_, p in pieces[1:])
    assert len(documents[3]) == 2 and len(documents[None]) == 2
    tokens = sum(r.length for r in rows)
    assert len(sequences) <= 1.05 * tokens / 256 + 1


def test_no_documents(no_documents, tokenizer_path):
    assert pack_documents(no_documents, tokenizer_path).count() == 0
