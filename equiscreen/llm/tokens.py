"""Token ids of whole texts through the ``tokenizers`` library.

A byte-level BPE never merges across a space that is followed by a visible
character, so a text can be encoded word by word with the same result as in one
call.  Words repeat, so each Python worker keeps a bounded dictionary of encoded
words and calls the library only for new ones; a very long text never exists as
one large encoding object.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np
from pyspark.sql import SparkSession

ID_BYTES = 4
_BEFORE_WORD = re.compile(r"(?= \S)")
_MARKS = ".,"


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    ``cache_words`` bounds the dictionary of encoded words; when it is full it
    starts afresh.  A special token written out in a text gets its own id, as in
    the library's plain call, unless ``special_tokens`` is false: then it is
    ordinary text.
    """

    def __init__(self, model_json: str, cache_words: int = 800_000, special_tokens: bool = True):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self._full = Tokenizer.from_str(model_json)
        self._full.encode_special_tokens = True
        # Words of letters only need no splitting pattern, which takes most of the time.
        self._letters = Tokenizer.from_str(model_json)
        self._letters.encode_special_tokens = True
        self._letters.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split(" ", "merged_with_next"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        # The byte-level alphabet leaves plain letters as they are and writes a space as \u0120.
        self._plain_letters = Tokenizer.from_str(model_json)
        self._plain_letters.encode_special_tokens = True
        self._plain_letters.pre_tokenizer = pre_tokenizers.Metaspace("\u0120", "never", True)
        # Texts that hold a special token are rare and encoded in one call.
        self._plain = Tokenizer.from_str(model_json)
        self._special = [t.content for t in self._plain.get_added_tokens_decoder().values() if t.special] if special_tokens else []
        vocabulary = self._full.get_vocab()
        self.vocabulary_size = max(vocabulary.values()) + 1
        self._starts_word = np.zeros(self.vocabulary_size, dtype=bool)
        self._starts_word[[i for token, i in vocabulary.items() if token[0] == "\u0120"]] = True
        self._limit = cache_words
        self._words: dict[str, bytes] = {}

    def _ids(self, tokenizer, text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def _learn(self, tokenizer, words: list[str]) -> None:
        """Encode words in one call; an id whose token begins with a space begins a word."""
        if words:
            ids = self._ids(tokenizer, " " + " ".join(words))
            starts = (np.flatnonzero(self._starts_word[ids]) * ID_BYTES).tolist()
            data = ids.tobytes()
            self._words.update(zip(words, map(data.__getitem__, map(slice, starts, starts[1:] + [None]))))

    def _learn_new(self, words: set[str]) -> None:
        letters = {w for w in words if w.isalpha()}
        rest = words - letters
        marked = [w for w in rest if w[-1] in _MARKS and w[:-1].isalpha()]
        self._learn(self._full, list(rest.difference(marked)))
        letters.update(w[:-1] for w in marked)
        letters = letters.difference(self._words)
        plain = set(filter(str.isascii, letters))
        self._learn(self._plain_letters, list(plain))
        self._learn(self._letters, list(letters - plain))
        for word in marked:
            self._words[word] = self._words[word[:-1]] + self._marks[word[-1]]

    @functools.cached_property
    def _marks(self) -> dict[str, bytes]:
        return {m: self._ids(self._full, m).tobytes() for m in _MARKS}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of whole texts; null and empty texts have none."""
        if len(self._words) > self._limit:
            self._words.clear()
        split = [(text or "").split(" ") for text in texts]
        first = [words.pop(0) for words in split]
        new = set().union(*split).difference(self._words)
        spaced = {w for w in new if not w or w[0].isspace()}
        if new:
            self._learn_new(new - spaced)
        return [self._ids(self._plain, text).tobytes() if text and any(s in text for s in self._special)
                else self._encode_spaced(text) if spaced and not spaced.isdisjoint(words)
                else self._first(begin) + b"".join(map(self._words.__getitem__, words))
                for text, begin, words in zip(texts, first, split)]

    def _first(self, word: str) -> bytes:
        return self._ids(self._full, word).tobytes() if word else b""

    def _encode_spaced(self, text: str) -> bytes:
        """A text with runs of white space, whose parts may hold inner spaces."""
        return b"".join(map(self._first, _BEFORE_WORD.split(text)))


@functools.lru_cache(maxsize=2)
def encoder(model_json: str) -> WordEncoder:
    """The worker's encoder of this model, kept between tasks."""
    return WordEncoder(model_json)


def broadcast_model(spark: SparkSession, tokenizer_path: str):
    """Broadcast a tokenizer file (a few MB at most), so executors need no copy of it."""
    with open(tokenizer_path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())
