"""Personal data in documents: e-mail and IP addresses, card and phone numbers.

Patterns with checks find the regular forms.  A skip-chain conditional random
field then labels the other tokens that hold digits or an at sign: neighbouring
tokens, and distant tokens with the same digits, share potentials, so that a
number found once is also found where it is written in another way.  The field
is trained on what the patterns find.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscreen.llm.common import map_slices, read_table, span_digest, texts

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)
TRAINING_TEXTS = 20_000
CONFIDENCE = 0.8
AGREEMENT = 5.0
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_MARK = re.compile(r"[0-9@]")
_REST = re.compile(r"\S*")
_EDGES = ".,;:!?()[]{}<>\"'"
_SHAPES = 19


def luhn(digits: str) -> bool:
    """Checksum of card numbers: every second digit from the right counts double."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """Addresses, leftmost first.  Starting at the at signs keeps long runs of letters cheap."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            found.append((start, domain.end()))
            free = domain.end()
        at = text.find("@", max(at + 1, free))
    return found


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the regular forms by kind, then start; end exclusive."""
    found = [(0, *span) for span in _emails(text)]
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(_byte(p) for p in m.group().split("."))]
    for kind, pattern, least, most in ((2, _CARD, 13, 19), (3, _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = re.sub(r"[^0-9]", "", m.group())
            if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                found.append((kind, *m.span()))
    return found


def _byte(part: str) -> bool:
    return len(part := part.lstrip("0")) <= 3 and int(part or 0) <= 255


def tokens(text: str) -> list[tuple[int, int]]:
    """Runs of visible characters that hold a digit or an at sign, without outer punctuation."""
    found, free = [], 0
    while mark := _MARK.search(text, free):
        start = mark.start()
        while start > free and not text[start - 1].isspace():
            start -= 1
        end = free = _REST.match(text, mark.start()).end()
        while text[end - 1] in _EDGES:
            end -= 1
        while text[start] in _EDGES:
            start += 1
        found.append((start, end))
    return found


def shape(token: str) -> list[float]:
    """Features of a token's form, none of which repeats a pattern's checks."""
    digits = sum(map(str.isdigit, token))
    sizes = [digits >= n for n in (1, 3, 5, 7, 9, 11, 13, 16, 20)]
    return [1.0, *map(float, sizes), "@" in token, token.count(".") == 1, token.count(".") >= 2, token.count(".") == 3,
            token[0] == "+", "-" in token, any(map(str.isalpha, token)), len(token) == digits, len(token) > 24]


@dataclass
class Graph:
    """Tokens of some texts: features, labels (-1: open), and links as pairs of token numbers."""

    spans: list[tuple[int, int, int]]
    features: np.ndarray
    labels: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def build_graph(found: list[tuple[str, list[tuple[int, int, int]]]]) -> Graph:
    """Link each token to the one before it and to the last earlier token with the same digits."""
    spans, features, labels, chain, skip = [], [], [], [], []
    for number, (text, base) in enumerate(found):
        covered = sorted((start, end, kind) for kind, start, end in base)
        last, next_base = {}, 0
        for i, (start, end) in enumerate(tokens(text)):
            while next_base < len(covered) and covered[next_base][1] <= start:
                next_base += 1
            inside = next_base < len(covered) and covered[next_base][0] < end
            token, me = text[start:end], len(spans)
            if i:
                chain.append((me - 1, me))
            digits = re.sub(r"[^0-9]", "", token)
            key = digits[-7:] if len(digits) >= 7 and "@" not in token else token.lower()
            if key in last and last[key] < me - 1:
                skip.append((last[key], me))
            last[key] = me
            spans.append((number, start, end))
            features.append(shape(token))
            labels.append(covered[next_base][2] if inside else -1)
    pairs = lambda p: np.array(p, np.int64).reshape(-1, 2)
    return Graph(spans, np.array(features, float).reshape(-1, _SHAPES), np.array(labels, np.int64), pairs(chain), pairs(skip))


@dataclass
class Field:
    """Weights of the token forms, and of label pairs along chain and skip links."""

    unary: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def _neighbour_labels(links: np.ndarray, one_hot: np.ndarray) -> np.ndarray:
    total = np.zeros_like(one_hot)
    np.add.at(total, links[:, 0], one_hot[links[:, 1]])
    np.add.at(total, links[:, 1], one_hot[links[:, 0]])
    return total


def observations(graph: Graph) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different observations of tokens -- form, labels of neighbours, own label -- and how often each occurs."""
    labels = np.where(graph.labels < 0, OTHER, graph.labels)
    y = np.eye(OTHER + 1)[labels]
    x = np.hstack([graph.features, _neighbour_labels(graph.chain, y), _neighbour_labels(graph.skip, y)])
    kinds, counts = np.unique(np.hstack([x, labels[:, None]]), axis=0, return_counts=True)
    return kinds[:, :-1], kinds[:, -1].astype(np.int64), counts


def train(x: np.ndarray, labels: np.ndarray, counts: np.ndarray, steps: int = 400, rate: float = 0.5,
          decay: float = 1e-3) -> Field:
    """Maximise the pseudo-likelihood of ``observations``: each label given the form and the neighbours' labels.

    The prior expects equal labels at both ends of a skip link, because texts
    rarely show the patterns a number in two forms.
    """
    n = OTHER + 1
    y, share = np.eye(n)[labels], (counts / max(1, counts.sum()))[:, None]
    prior = np.zeros((_SHAPES + 2 * n, n))
    prior[-n:] = AGREEMENT * np.eye(n)
    weights = prior.copy()
    speed = np.zeros_like(weights)
    for _ in range(steps if len(x) else 0):
        z = x @ weights
        p = np.exp(z - z.max(1, keepdims=True))
        gradient = x.T @ (share * (y - p / p.sum(1, keepdims=True))) - decay * (weights - prior)
        speed = 0.9 * speed + rate * gradient / (1 + np.abs(x).max())
        weights += speed
    both = lambda w: (w + w.T) / 2
    return Field(weights[:_SHAPES], both(weights[_SHAPES:_SHAPES + n]), both(weights[_SHAPES + n:]))


def beliefs(graph: Graph, crf: Field, rounds: int = 12) -> np.ndarray:
    """Label probabilities of every token by loopy message passing; labels found by patterns are fixed."""
    n = OTHER + 1
    local = graph.features @ crf.unary
    local -= local.max(1, keepdims=True)
    fixed = graph.labels >= 0
    local[fixed] = np.where(np.eye(n)[graph.labels[fixed]] > 0, 0, -50.0)
    links = np.vstack([graph.chain, graph.skip])
    potentials = np.concatenate([np.broadcast_to(crf.chain, (len(graph.chain), n, n)),
                                 np.broadcast_to(crf.skip, (len(graph.skip), n, n))])
    source, target = np.concatenate([links, links[:, ::-1]]).T
    potentials = np.exp(np.concatenate([potentials, potentials]))
    back = np.roll(np.arange(len(source)), len(links))
    messages = np.zeros((len(source), n))
    for _ in range(rounds if len(links) else 0):
        total = local.copy()
        np.add.at(total, target, messages)
        outgoing = total[source] - messages[back]
        outgoing = np.exp(outgoing - outgoing.max(1, keepdims=True))
        new = np.log(np.einsum("ea,eab->eb", outgoing, potentials) + 1e-300)
        new -= new.max(1, keepdims=True)
        messages = 0.5 * messages + 0.5 * new
    np.add.at(local, target, messages)
    p = np.exp(local - local.max(1, keepdims=True))
    return p / p.sum(1, keepdims=True)


def added_spans(found: list[tuple[str, list]], crf: Field) -> list[list[tuple[int, int, int]]]:
    """Spans of open tokens that the field labels with confidence, per text."""
    graph = build_graph(found)
    added: list[list[tuple[int, int, int]]] = [[] for _ in found]
    if len(graph.spans) and (graph.labels < 0).any():
        p = beliefs(graph, crf)
        best = p.argmax(1)
        for i in np.flatnonzero((graph.labels < 0) & (best != OTHER) & (p.max(1) >= CONFIDENCE)):
            number, start, end = graph.spans[i]
            added[number].append((int(best[i]), start, end))
    return added


def find_personal_data(docs: DataFrame, training_texts: int = TRAINING_TEXTS) -> DataFrame:
    """``doc_id, base, spans`` of every row, both lists of ``(kind, start, end)`` by kind, then start.

    Positions count code points, ends are exclusive.  ``base`` has the regular
    forms, ``spans`` these and what the field adds.  Null texts count as empty.
    The field is trained on at most about ``training_texts`` different texts with
    digits or at signs, chosen by the hash of the text.  Only counts of equal observations
    leave the tasks, and there are few kinds of them.  Repeated rows get equal spans.
    """
    docs = texts(docs)
    marked = docs.where(F.col("text").rlike("[0-9@]"))
    share = min(1.0, training_texts / max(1, marked.count()))
    sample = marked.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)

    def observe(rows):
        found = [(t, base_spans(t)) for t in rows.column("text").to_pylist()]
        x, labels, counts = observations(build_graph(found))
        return {"x": list(x), "label": labels, "tokens": counts}

    seen = (map_slices(sample, observe, "x array<double>, label long, tokens long").groupBy("x", "label")
            .agg(F.sum("tokens").alias("tokens")).orderBy("x", "label").toPandas())
    crf = train(np.array(seen["x"].tolist()).reshape(-1, _SHAPES + 2 * len(KINDS) + 2), seen["label"].to_numpy(), seen["tokens"].to_numpy())

    def scan(rows):
        found = [(t or "", base_spans(t or "")) for t in rows.column("text").to_pylist()]
        named = lambda spans: [{"kind": KINDS[k], "start": a, "end": b} for k, a, b in sorted(spans)]
        return {"doc_id": rows.column("doc_id"), "base": [named(base) for _, base in found],
                "spans": [named(base + more) for (_, base), more in zip(found, added_spans(found, crf))]}

    spans = "array<struct<kind:string,start:int,end:int>>"
    return map_slices(docs, scan, f"doc_id long, base {spans}, spans {spans}")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the personal data in every document, to redact it before training."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", *span_digest(F.col("base"), F.col("spans"), KINDS))
