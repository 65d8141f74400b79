"""Secrets in documents: access keys, passwords, tokens.

A trigram index tells which documents can match a rule.  Each rule's pattern is
turned into a Boolean query over trigrams that every match must contain; the
postings of those trigrams are intersected, and only the documents left are
searched with the pattern.  A rule without such trigrams searches all documents.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscreen.llm.common import read_table, span_digest, staged, texts


@dataclass(frozen=True)
class Rule:
    """A pattern whose ``group`` must have ``min_length`` characters; ``quick`` is a cheap necessary pattern."""

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0
    quick: str | None = None


BASE_RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 1),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]+", 32, quick="[0-9a-f]{32}"),
)
# Public formats of further credentials.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]+", 15),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)


def trigram_query(pattern: str, most: int = 64) -> list[list[frozenset[str]]]:
    """Lower-case trigrams every match contains: all clauses must hold, each by one of its alternatives.

    Runs of literals, alternations and optional parts are expanded to at most
    ``most`` strings; anything else ends a run.  An empty list means that no
    trigram is mandatory.
    """
    def strings(items) -> set[str] | None:
        """All strings that the parsed ``items`` match, or None if they are too many."""
        found = {""}
        for op, value in items:
            name = str(op)
            if name == "LITERAL":
                part = {chr(value).lower()}
            elif name == "IN" and len(value) <= 8 and all(str(o) == "LITERAL" for o, _ in value):
                part = {chr(v).lower() for _, v in value}
            elif name == "SUBPATTERN":
                part = strings(value[-1])
            elif name == "BRANCH":
                parts = [strings(b) for b in value[1]]
                part = None if None in parts else set().union(*parts)
            elif name == "MAX_REPEAT" and value[:2] == (0, 1):
                part = strings(value[2])
                part = part and part | {""}
            else:
                part = None
            if part is None or len(found) * len(part) > most:
                return None
            found = {a + b for a, b in product(found, part)}
        return found

    runs, items = [[]], list(re._parser.parse(pattern))
    for item in items:
        if strings(runs[-1] + [item]) is not None:
            runs[-1].append(item)
        else:
            runs.append([item] if strings([item]) is not None else [])
    clauses = [[frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in sorted(strings(run))] for run in runs]
    # An alternative that asks for more than another one adds nothing.
    return [[a for a in clause if not any(b < a for b in clause)] for clause in clauses if all(clause)]


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings ``trigram, doc_id`` of the given trigrams, ignoring case."""
    lowered = docs.select("doc_id", F.lower("text").alias("text"))
    present = F.array_compact(F.array(*(F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams)))
    return lowered.select("doc_id", F.explode(present).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``doc_id, kinds``: the rules with mandatory trigrams that each document can match."""
    wanted = [(rule.kind, c, a, trigram, len(alternative), len(clauses))
              for rule in rules for clauses in [trigram_query(rule.pattern)]
              for c, clause in enumerate(clauses) for a, alternative in enumerate(clause) for trigram in sorted(alternative)]
    query = docs.sparkSession.createDataFrame(
        wanted, "kind string, clause int, alternative int, trigram string, trigrams int, clauses int")
    postings = trigram_index(docs, sorted({w[3] for w in wanted})).distinct()
    return (postings.join(F.broadcast(query), "trigram")
            .groupBy("doc_id", "kind", "clause", "alternative", "trigrams", "clauses").count()
            .where("count = trigrams")
            .groupBy("doc_id", "kind", "clauses").agg(F.count_distinct("clause").alias("held")).where("held = clauses")
            .groupBy("doc_id").agg(F.collect_set("kind").alias("kinds")))


def matches(text: Column, rule: Rule) -> Column:
    """Spans ``(start, end, kind)`` of a rule's matches in code points, leftmost first, end exclusive.

    The text between matches and the matches themselves, taken in turn, give the
    positions.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    span = "struct<start:int,end:int,kind:string>"

    def add(state, part):
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        found = F.array(F.struct(start.alias("start"), end.alias("end"), F.lit(rule.kind).alias("kind")))
        keep = F.coalesce(F.length(part["value"]) >= rule.min_length, F.lit(False))
        return F.struct(end.alias("at"), F.when(keep, F.concat(state["spans"], found)).otherwise(state["spans"]).alias("spans"))

    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))
    return F.aggregate(parts, empty, add, lambda state: state["spans"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + FORMAT_RULES) -> DataFrame:
    """``doc_id, spans`` of every row: all matches of all rules by start, then in the order of the rules.

    Null texts count as empty.  Rows without an id aren't in the index and are
    searched with every rule.
    """
    docs = texts(docs).withColumn("text", F.coalesce("text", F.lit("")))
    indexed = [rule.kind for rule in rules if trigram_query(rule.pattern)]
    possible = staged(candidates(docs.where("doc_id is not null"), rules), "secret-candidates")
    none = F.array().cast("array<struct<start:int,end:int,kind:string>>")
    found = []
    for rule in rules:
        search = F.col("doc_id").isNull() | F.coalesce(F.array_contains("kinds", rule.kind), F.lit(False)) \
            if rule.kind in indexed else F.lit(True)
        if rule.quick:
            search = search & F.col("text").rlike(rule.quick)
        found.append(F.when(search, matches(F.col("text"), rule)).otherwise(none))
    order = F.create_map(*(F.lit(x) for i, rule in enumerate(rules) for x in (rule.kind, i)))
    ranked = F.transform(F.concat(*found), lambda s: F.struct(s["start"], order[s["kind"]].alias("rank"), s["end"], s["kind"]))
    return docs.join(possible, "doc_id", "left").select("doc_id", F.array_sort(ranked).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in every document, to redact them before training."""
    kinds = tuple(rule.kind for rule in BASE_RULES)
    base = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id", *span_digest(base, F.col("spans"), kinds))
