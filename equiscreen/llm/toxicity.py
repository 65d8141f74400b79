"""Toxicity scores from a lexicon that also matches misspelled terms.

The lexicon is learned from labelled documents: words, and beginnings of words,
that occur in many different contexts of toxic documents and hardly in others.
Its trie is intersected with Levenshtein automata, so a token is looked up with
all its misspellings in one walk.  Each match is weighed by its context window:
terms inside quotation marks count apart from terms used in the writer's own
voice, and close matches strengthen each other.  A small logistic model turns
these counts into a score.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscreen.llm.common import held_out, labelled_rows, map_slices, read_table, staged, texts

TOXIC = 0.7
MAX_FIT_ROWS = 40_000
MIN_CONTEXTS = 4
MIN_ODDS = 30.0
FUZZY_LETTERS = 5
STEM_LETTERS = (4, 5, 6)
WINDOW_TOKENS = 12
DISGUISED_LETTERS = 4
EXACT, MISSPELLED, DISGUISED = 1, 2, 3
_WORD = re.compile(r"[^\W\d_]+")
# Digits and symbols may stand for letters at the beginning of a word and inside it.
_TOKEN = re.compile(r"[\d$@*]?[^\W\d_]+(?:[\d$@*!#+]+[^\W\d_]+)*")
# Marks that open a quotation, and those that close it.
_QUOTES = {'"': '"', "\u201c": "\u201d", "\u201e": "\u201c\u201d", "\u00ab": "\u00bb", "\u00bb": "\u00ab"}
_MARK = re.compile('[\n"\u201c\u201d\u201e\u00ab\u00bb]')


def _best(grades) -> int:
    return min(filter(None, grades), default=0)


@dataclass
class Lexicon:
    """Trie of terms, walked with at most one edit; a term ending in ``*`` matches any continuation.

    The states of the automaton are sets of (trie node, edits so far).  They are
    built when a token first needs them, which keeps the automaton as small as
    the texts allow.  Two swapped neighbours are one edit.  Terms of fewer than
    ``FUZZY_LETTERS`` letters match only as they are, or from ``DISGUISED_LETTERS``
    on with a digit or symbol in the word.  ``known`` holds ordinary words that
    look like a misspelled term.
    """

    terms: tuple[str, ...]
    known: frozenset[str] = frozenset()
    _nodes: list[dict[str, int]] = field(default_factory=lambda: [{}])
    _ends: dict[int, tuple[bool, int]] = field(default_factory=dict)
    _turned: dict[int, str] = field(default_factory=dict)

    def __post_init__(self):
        for term in self.terms:
            letters, node = term.rstrip("*"), 0
            for before, letter in zip(["", *letters], letters):
                if letter not in self._nodes[node]:
                    self._nodes[node][letter] = len(self._nodes)
                    self._nodes.append({})
                node = self._nodes[node][letter]
                self._turned[node] = before
            self._ends[node] = (term.endswith("*") or self._ends.get(node, (False,))[0], len(letters))
        self._states: dict[frozenset, int] = {}
        self._sets: list[frozenset] = []
        self._moves: list[dict[str, int]] = []
        self._begins: list[int] = []
        self._accepts: list[int] = []
        self._seen: dict[str, int] = {}
        self._state(frozenset([(0, 0)]))

    def _grade(self, node: int, edits: int, finished: bool) -> int:
        open_ended, letters = self._ends.get(node, (False, 0))
        if not letters or not (finished or open_ended) or edits and letters < DISGUISED_LETTERS:
            return 0
        return EXACT if not edits else MISSPELLED if letters >= FUZZY_LETTERS else DISGUISED

    def _state(self, pairs: frozenset) -> int:
        """Number of a state, with the grade of a word that passes it and of one that ends in it."""
        if pairs not in self._states:
            self._states[pairs] = len(self._sets)
            self._sets.append(pairs)
            self._moves.append({})
            # A missing last letter: the end of a term one step below an unedited node.
            short = [self._grade(child, 1, True) for n, e in pairs if n and not e for child in self._nodes[n].values()]
            self._begins.append(_best(self._grade(n, e, False) for n, e in pairs))
            self._accepts.append(_best([*short, *(self._grade(n, e, True) for n, e in pairs)]))
        return self._states[pairs]

    def _step(self, state: int, letter: str) -> int:
        reached: dict[int, int] = {}

        def reach(node: int | None, edits: int) -> None:
            if node is not None and edits < reached.get(node, 2):
                reached[node] = edits

        for node, edits in self._sets[state]:
            if node < 0:  # The later of two swapped letters was read; the earlier one must follow.
                if letter == self._turned[-node]:
                    reach(-node, 1)
                continue
            children = self._nodes[node]
            reach(children.get(letter), edits)
            if not edits:
                reach(node, 1)
                for child in children.values():
                    reach(child, 1)
                    after = self._nodes[child].get(letter)
                    if after is not None:
                        reach(after, 1)
                        reach(-after, 1)
        return self._state(frozenset(reached.items()))

    def _walk(self, word: str) -> int:
        state, begun = 0, 0
        for letter in word:
            following = self._moves[state].get(letter)
            if following is None:
                following = self._moves[state][letter] = self._step(state, letter)
            state = following
            begun = _best((begun, self._begins[state]))
            if begun == EXACT or not self._sets[state]:
                return begun
        return _best((begun, self._accepts[state]))

    def match(self, word: str) -> int:
        """``EXACT``, ``MISSPELLED`` or 0 for a lower-case word."""
        found = self._seen.get(word)
        if found is None:
            if len(self._seen) > 300_000:
                self._seen.clear()
            found = self._walk(word)
            if found == DISGUISED:
                found = 0 if word.isalpha() else MISSPELLED
            if found == MISSPELLED and word in self.known:
                found = 0
            self._seen[word] = found
        return found

    def match_token(self, token: str) -> int:
        """The best match of a token as a whole and of the words that digits and symbols part."""
        return self.match(token) if token.isalpha() else _best(map(self.match, (token, *_WORD.findall(token))))


def quotations(text: str) -> list[tuple[int, int]]:
    """Spans between quotation marks that open and close on the same line, in their order."""
    found, opened, start = [], None, 0
    for mark in _MARK.finditer(text):
        if mark.group() == "\n":
            opened = None
        elif opened is None:
            opened, start = (mark.group() if mark.group() in _QUOTES else None), mark.end()
        elif mark.group() in _QUOTES[opened]:
            found.append((start, mark.start()))
            opened = None
    return found


def evidence(text: str | None, lexicon: Lexicon) -> list[float]:
    """Counts of matches of a whole text: own voice, misspelled, quoted, densest window, per word."""
    lowered = (text or "").lower()
    words = _TOKEN.findall(lowered)
    found = [(i, grade) for i, grade in enumerate(map(lexicon.match_token, words)) if grade]
    if not found:
        return [0.0] * 5
    spans = [m.span() for m in _TOKEN.finditer(lowered)]
    quotes = quotations(lowered)
    counts, voiced = [0, 0, 0], []
    for i, grade in found:
        # The last quotation that begins before the term.
        before = bisect_right(quotes, (spans[i][0], math.inf))
        if before and spans[i][1] <= quotes[before - 1][1]:
            counts[2] += 1
        else:
            counts[grade - 1] += 1
            voiced.append(i)
    densest = last = 0
    for first, i in enumerate(voiced):
        while last < len(voiced) and voiced[last] - i < WINDOW_TOKENS:
            last += 1
        densest = max(densest, last - first)
    return [*map(math.log1p, counts), math.log1p(densest), 10 * math.sqrt(len(voiced) / len(words))]


def _terms(word: str) -> tuple[str, ...]:
    """A word and its beginnings."""
    return (word, *(word[:n] + "*" for n in STEM_LETTERS if len(word) >= n))


def term_contexts(rows: DataFrame) -> DataFrame:
    """``term, contexts``: in how many contexts each word, or beginning of words, occurs.

    A term counts once per distinct preceding word, not once per document:
    copies of a document repeat its words in the same contexts, so they make no
    ordinary word stand out.
    """
    def pairs(batch):
        found = set()
        for text in batch.column("text").to_pylist():
            words = _WORD.findall((text or "").lower())
            found.update((t, before) for word, before in zip(words, ["", *words]) for t in _terms(word))
        return {"term": [t for t, _ in found], "context": [c for _, c in found]}

    return (map_slices(rows.select("text"), pairs, "term string, context string")
            .distinct().groupBy("term").agg(F.count("*").alias("contexts")))


def term_documents(rows: DataFrame, only: frozenset[str]) -> DataFrame:
    """``term, documents``: how many texts hold each of the given terms, summed up before the shuffle."""
    wanted = rows.sparkSession.sparkContext.broadcast(only)

    def counts(batch):
        found = Counter()
        for text in batch.column("text").to_pylist():
            words = set(_WORD.findall((text or "").lower()))
            found.update(wanted.value.intersection(t for word in words for t in _terms(word)))
        return {"term": list(found), "documents": list(found.values())}

    return (map_slices(rows.select("text"), counts, "term string, documents long", rows=1024)
            .groupBy("term").agg(F.sum("documents").alias("documents")))


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """All terms from ``text, label`` rows that are far commoner in toxic texts; the rows bound their number."""
    toxic, clean = labelled.where("label = 1"), labelled.where("label = 0")
    contexts = staged(term_contexts(toxic).where(F.col("contexts") >= MIN_CONTEXTS), "toxic-terms")
    candidates = frozenset(r.term for r in contexts.select("term").collect())
    sizes = dict(labelled.groupBy("label").count().collect())
    ratio = (sizes.get(0.0) or 1) / (sizes.get(1.0) or 1)
    in_toxic, in_clean = (term_documents(rows, candidates).withColumnRenamed("documents", name)
                          for rows, name in ((toxic, "in_toxic"), (clean, "in_clean")))
    common = F.col("in_toxic") * ratio >= MIN_ODDS * (F.coalesce("in_clean", F.lit(0)) + 0.1)
    counts = {r.term: r.contexts for r in contexts.join(in_toxic, "term").join(in_clean, "term", "left").where(common).collect()}
    # A beginning that nearly always continues as one and the same word adds nothing to that word.
    single = {word[:n] + "*" for word, count in counts.items() if word[-1] != "*" for n in STEM_LETTERS
              if count > 0.8 * counts.get(word[:n] + "*", math.inf)}
    terms = tuple(sorted(t for t in counts if t not in single))
    shared = labelled.sparkSession.sparkContext.broadcast(Lexicon(terms))

    def lookalikes(batch):
        lowered = [(t or "").lower() for t in batch.column("text").to_pylist()]
        words = [w for t in lowered for w in {*_TOKEN.findall(t), *_WORD.findall(t)}]
        return {"word": [w for w in words if shared.value.match(w) == MISSPELLED]}

    known = map_slices(clean.select("text"), lookalikes, "word string").distinct().collect()
    return Lexicon(terms, frozenset(r.word for r in known))


def fit_weights(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression with a constant, by Newton steps; one class gives a constant score."""
    z = np.hstack([x, np.ones((len(x), 1))])
    weights = np.zeros(z.shape[1])
    if not len(y) or y.min() == y.max():
        weights[-1] = 4.0 if len(y) and y[0] else -4.0
        return weights
    penalty = ridge * np.diag([1.0] * x.shape[1] + [1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-z @ weights))
        step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + penalty, z.T @ (y - p) - penalty @ weights)
        weights += np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-8:
            break
    return weights


def toxicity_scores(docs: DataFrame, labels: DataFrame, max_fit_rows: int = MAX_FIT_ROWS) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every row of ``docs``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; other values are ignored).
    At most about ``max_fit_rows`` labelled rows outside the held-out third are
    used to learn the lexicon and the weights.  Repeated rows get equal scores.  Null and empty texts match
    nothing and get the score of other texts without a match.
    """
    spark = docs.sparkSession
    labelled = staged(labelled_rows(texts(docs), labels, "toxic", max_fit_rows), "toxicity-labelled")
    lexicon = spark.sparkContext.broadcast(learn_lexicon(labelled))

    def gather(rows):
        return {"doc_id": rows.column("doc_id").to_pylist(),
                "evidence": [evidence(t, lexicon.value) for t in rows.column("text").to_pylist()]}

    schema = "doc_id long, evidence array<double>"
    fitted = (map_slices(labelled.select("doc_id", "text"), gather, schema)
              .join(labelled.select("doc_id", "label").distinct(), "doc_id").select("evidence", "label").toPandas())
    weights = fit_weights(np.array(fitted["evidence"].tolist()).reshape(-1, 5), fitted["label"].to_numpy(float))

    def score(rows):
        found = gather(rows)
        z = np.array(found.pop("evidence")) @ weights[:-1] + weights[-1]
        return found | {"score": 1 / (1 + np.exp(-z))}

    scores = map_slices(texts(docs), score, "doc_id long, score double")
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of every document, to keep abuse out of a training corpus."""
    return toxicity_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
