"""Quarterly statements and the ten accounting rules.

Statements arrive long: one row per ``(ticker, period_end, statement, item)``.
An item that appears in several statements is taken wholly from the first of
income, balance and cash flow in which the ticker reports it in any quarter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equiscreen import params
from equiscreen.functions import nan_to_null

FIGURES = params.RULE_FIGURES
RULE_FLAGS = tuple(f"r{i}" for i in range(1, 11))


def _statement_rank(col: str = "statement") -> Column:
    rank = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(params.STATEMENT_ORDER))):
        rank = F.when(F.col(col) == name, F.lit(i)).otherwise(rank)
    return rank


def item_name(figure: str) -> str:
    """Statement item of a figure column: ``basic_eps`` is ``Basic EPS``."""
    return " ".join(w.upper() if w in params.UPPER_CASE_WORDS else w.capitalize() for w in figure.split("_"))


def fundamentals_wide(statements: DataFrame, figures: tuple[str, ...] = FIGURES) -> DataFrame:
    """One row per ``(ticker, period_end)`` with the given figures (default: the nine the rules read).

    The statement chosen for an item is the lowest-ranked one that holds the
    item for that ticker in any quarter (a window keyed by ticker and item, at
    most one row per quarter and statement).  Every period of the ticker gets a
    row, also when none of the items is reported in it.
    """
    items = {item_name(name): name for name in figures}
    rank = _statement_rank()
    rows = statements.select("ticker", "period_end", "item", rank.alias("rank"),
                             nan_to_null("value").alias("value"))
    best = F.min("rank").over(Window.partitionBy("ticker", "item"))
    chosen = (rows.withColumn("best", F.when(F.col("item").isin(*items), best))
              .withColumn("use", F.col("rank") == F.col("best")))
    values = [F.max(F.when(F.col("use") & (F.col("item") == item), F.col("value"))).alias(name)
               for item, name in items.items()]
    return chosen.groupBy("ticker", "period_end").agg(*values).select("ticker", "period_end", *figures)


def _margin(oi: Column, rev: Column) -> Column:
    return F.when(rev > 0, oi / rev).otherwise(F.lit(-1.0))


def _rules(q: dict[str, Column], p: dict[str, Column]) -> list[Column]:
    """The ten rules on the latest quarter ``q`` and the previous one ``p`` (zero-filled)."""
    return [
        q["total_revenue"] > p["total_revenue"],
        q["net_income"] > 0,
        q["net_income"] > p["net_income"],
        q["operating_cash_flow"] > 0,
        q["operating_cash_flow"] > q["net_income"],
        q["free_cash_flow"] > 0,
        _margin(q["operating_income"], q["total_revenue"]) > _margin(p["operating_income"], p["total_revenue"]),
        F.when(q["current_liabilities"] > 0, q["current_assets"] / q["current_liabilities"]).otherwise(0.0) > 1.2,
        q["total_debt"] < p["total_debt"],
        F.when(q["stockholders_equity"] > 0, q["net_income"] / q["stockholders_equity"]).otherwise(-1.0) > 0.03,
    ]


def scorecard(wide: DataFrame, min_score: int = params.MIN_RULE_SCORE) -> DataFrame:
    """Per ticker: the rules on its latest two quarters, score and class.

    Missing figures count as 0.0.  A ticker with one quarter is NOT_UP with
    NULL flags and score.
    """
    w = Window.partitionBy("ticker").orderBy(F.col("period_end").desc())
    prev = {f: F.coalesce(F.lead(f, 1).over(w), F.lit(0.0)) for f in FIGURES}
    lagged = wide.select("ticker", "period_end", F.lead("period_end", 1).over(w).alias("previous_date"),
                         F.row_number().over(w).alias("rn"),
                         *[F.coalesce(F.col(f), F.lit(0.0)).alias(f) for f in FIGURES],
                         *[prev[f].alias(f"prev_{f}") for f in FIGURES])
    latest = lagged.filter(F.col("rn") == 1)
    q = {f: F.col(f) for f in FIGURES}
    p = {f: F.col(f"prev_{f}") for f in FIGURES}
    has_prev = F.col("previous_date").isNotNull()
    flags = [F.when(has_prev, rule).alias(name) for rule, name in zip(_rules(q, p), RULE_FLAGS)]
    scored = latest.select("ticker", F.col("period_end").alias("latest_date"), "previous_date", *flags,
                           *[F.col(f) for f in FIGURES], *[F.col(f"prev_{f}") for f in FIGURES])
    score = sum(F.col(r).cast("int") for r in RULE_FLAGS)
    return (scored.withColumn("score", score.cast("int"))
            .withColumn("predicted_class",
                        F.when(F.col("score") >= min_score, params.UP).otherwise(params.NOT_UP)))


def rule_history(wide: DataFrame, min_score: int = params.MIN_RULE_SCORE) -> DataFrame:
    """Every quarter scored with the ten rules; a NULL operand fails its rule."""
    w = Window.partitionBy("ticker").orderBy("period_end")
    cur = {f: F.col(f) for f in FIGURES}
    prev = {f: F.lag(f, 1).over(w) for f in FIGURES}
    rev, prev_rev = cur["total_revenue"], prev["total_revenue"]
    rules = [
        rev > prev_rev,
        cur["net_income"] > 0,
        cur["net_income"] > prev["net_income"],
        cur["operating_cash_flow"] > 0,
        cur["operating_cash_flow"] > cur["net_income"],
        cur["free_cash_flow"] > 0,
        (rev > 0) & (prev_rev > 0)
        & (F.try_divide(cur["operating_income"], rev) > F.try_divide(prev["operating_income"], prev_rev)),
        (cur["current_liabilities"] > 0)
        & (F.try_divide(cur["current_assets"], cur["current_liabilities"]) > 1.2),
        cur["total_debt"] < prev["total_debt"],
        (cur["stockholders_equity"] > 0)
        & (F.try_divide(cur["net_income"], cur["stockholders_equity"]) > 0.03),
    ]
    score = sum(F.when(F.coalesce(r, F.lit(False)), 1).otherwise(0) for r in rules)
    out = wide.select("ticker", "period_end", score.cast("int").alias("total_score"))
    return out.withColumn("step2_prediction",
                          F.when(F.col("total_score") >= min_score, params.UP).otherwise(params.NOT_UP))


# Figures in each rule's formula: of the quarter, and of the one before it.
RULE_INPUTS = {
    "r1": (("total_revenue",), ("total_revenue",)),
    "r2": (("net_income",), ()),
    "r3": (("net_income",), ("net_income",)),
    "r4": (("operating_cash_flow",), ()),
    "r5": (("operating_cash_flow", "net_income"), ()),
    "r6": (("free_cash_flow",), ()),
    "r7": (("operating_income", "total_revenue"), ("operating_income", "total_revenue")),
    "r8": (("current_assets", "current_liabilities"), ()),
    "r9": (("total_debt",), ("total_debt",)),
    "r10": (("net_income", "stockholders_equity"), ()),
}


def quarter_rules(wide: DataFrame) -> DataFrame:
    """Every quarter that has an earlier one, with the rules of :func:`scorecard` and their figures.

    ``q`` and ``p`` hold the figures of the quarter and of the one before it,
    ``age`` counts quarters back from the ticker's latest.
    """
    newest = Window.partitionBy("ticker").orderBy(F.desc("period_end"))
    pairs = wide.select("ticker", "period_end", F.row_number().over(newest).alias("age"), F.struct(*FIGURES).alias("q"),
                        F.lead(F.struct(*FIGURES)).over(newest).alias("p")).where("p is not null")
    q, p = ({f: F.coalesce(F.col(f"{side}.{f}"), F.lit(0.0)) for f in FIGURES} for side in "qp")
    return pairs.select("*", *(rule.alias(name) for rule, name in zip(_rules(q, p), RULE_FLAGS)))


def gap_audit(wide: DataFrame, min_score: int = params.MIN_RULE_SCORE) -> DataFrame:
    """Per ticker, how much of its latest score rests on missing figures, which count as zero.

    A rule with a missing figure is open.  ``sure_class`` is the class that holds
    whatever the missing figures are, or ``OPEN``.
    """
    def missing(side: str, figures) -> list[Column]:
        return [F.col(f"{side}.{f}").isNull() for f in figures]

    def count(flags) -> Column:
        return sum((F.coalesce(flag, F.lit(False)).cast("int") for flag in flags), F.lit(0))

    opened = {rule: count(missing("q", now) + missing("p", before)) > 0 for rule, (now, before) in RULE_INPUTS.items()}
    previous = sorted({f for _, before in RULE_INPUTS.values() for f in before})
    rows = quarter_rules(wide).where("age = 1").select(
        "ticker", count(F.col(r) for r in RULE_FLAGS).alias("score"),
        count(missing("q", FIGURES) + missing("p", previous)).alias("missing_figures"),
        count(opened.values()).alias("open_rules"), count(F.col(r) & ~opened[r] for r in RULE_FLAGS).alias("sure_score"))
    sure = (F.when(F.col("sure_score") >= min_score, params.UP)
            .when(F.col("sure_score") + F.col("open_rules") < min_score, params.NOT_UP).otherwise("OPEN"))
    return rows.select("ticker", "score", F.when(F.col("score") >= min_score, params.UP).otherwise(params.NOT_UP).alias("predicted_class"),
                       "missing_figures", "open_rules", "sure_score", sure.alias("sure_class"))


def rule_value(wide: DataFrame, features: DataFrame, after_days: tuple[int, int] = (90, 100),
               min_score: int = params.MIN_RULE_SCORE) -> DataFrame:
    """What stocks gained after a quarter that passed each rule, and after one that failed it.

    A quarter's entry is the ticker's first row of ``features`` within
    ``after_days`` of the quarter's end, when its accounts are public.  Quarters
    without a labelled entry are left out.  ``stage2`` is the whole scorecard.
    """
    days = F.date_diff("date", "period_end")
    entry = F.min_by(F.struct("target", "future_return"), "date").alias("entry")
    score = sum(F.col(r).cast("int") for r in RULE_FLAGS)
    quarters = quarter_rules(wide).select("ticker", "period_end", *RULE_FLAGS, (score >= min_score).alias("stage2"))
    names = (*RULE_FLAGS, "stage2")
    entries = (features.join(quarters, "ticker").where(days.between(*after_days))
               .groupBy("ticker", "period_end", *names).agg(entry).where("entry.target is not null"))
    passed = entries.select("entry.*", F.inline(F.array(*(F.struct(F.lit(n).alias("rule"), F.col(n).alias("passes")) for n in names))))
    rules = entries.sparkSession.createDataFrame([(n,) for n in names], "rule string")

    def of(flag: Column, value: str) -> Column:
        return F.avg(F.when(flag, F.col(value).cast("double")))

    yes, no = F.col("passes"), ~F.col("passes")
    return rules.join(passed, "rule", "left").groupBy("rule").agg(
        F.count_if(yes).alias("passed"), F.count_if(no).alias("failed"), of(yes, "target").alias("passed_hit_rate"),
        of(no, "target").alias("failed_hit_rate"), of(yes, "future_return").alias("passed_return"),
        of(no, "future_return").alias("failed_return"))
