"""Accounting jobs: wide fundamentals, scorecard, rule history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscreen import params
from equiscreen.operators import fundamentals as fund
from equiscreen.plans.prices import TECHNICAL_ROWS_SQL_CTE, technical_frame
from equiscreen.plans.universe import UNIVERSE_SQL_CTE, qualified_tickers
from equiscreen.session import table_dir
from equiscreen.sources import sinks
from equiscreen.sources.tables import read_table

SCORECARD_COLUMNS = ("ticker", "latest_date", "previous_date") + fund.RULE_FLAGS + ("score", "predicted_class")


def statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fin_statements")


def fundamentals_wide(spark: SparkSession, data_dir: str, tickers: DataFrame | None = None) -> DataFrame:
    """One row per ticker and quarter with the nine figures the rules use.

    With ``tickers``, statements are read for those tickers only (semi join
    before the pivot).
    """
    st = statements(spark, data_dir)
    if tickers is not None:
        st = st.join(tickers.select("ticker"), "ticker", "left_semi")
    return fund.fundamentals_wide(st)


def fundamental_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten rules on each ticker's latest two quarters; UP at seven or more."""
    return fund.scorecard(fundamentals_wide(spark, data_dir)).select(*SCORECARD_COLUMNS)


def rule_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quarter of every ticker scored with NULLs failing."""
    return fund.rule_history(fundamentals_wide(spark, data_dir))


def fundamentals_matrix_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            survivors: DataFrame | None = None) -> DataFrame:
    """Write all 27 figures per quarter of each stage-one survivor, one folder per ticker.

    ``survivors`` has a ``ticker`` column (default: every qualified ticker).  A
    survivor that reports none of the figures gets no rows.
    """
    listed = survivors if survivors is not None else qualified_tickers(spark, data_dir)
    rows = statements(spark, data_dir).join(listed.select("ticker").distinct(), "ticker", "left_semi")
    items = [fund.item_name(f) for f in params.MATRIX_FIGURES]
    reporting = rows.filter(F.col("item").isin(items)).select("ticker").distinct()
    wide = fund.fundamentals_wide(rows.join(reporting, "ticker", "left_semi"), params.MATRIX_FIGURES)
    folder = sinks.publish(wide.repartition("ticker"), table_dir(spark, data_dir, "fundamentals_matrix", out_dir), ("ticker",))
    return sinks.read_parquet_table(spark, folder, wide.schema).select(*wide.columns)


def scorecard_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which verdicts on accounts rest on missing figures, to look those up before buying."""
    return fund.gap_audit(fundamentals_wide(spark, data_dir))


def rule_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether stocks that passed a rule gained more afterwards than those that failed it."""
    return fund.rule_value(fundamentals_wide(spark, data_dir), technical_frame(spark, data_dir))


# Reference SQL (DuckDB, raw tables as views) of what the accounting queries return.
FUNDAMENTALS_WIDE_SQL_CTE = """s AS (
  SELECT ticker, period_end, item,
         CASE statement WHEN 'income' THEN 0 WHEN 'balance' THEN 1 WHEN 'cash_flow' THEN 2 END AS rk,
         CASE WHEN (NOT isfinite(value) AND NOT isinf(value)) THEN NULL ELSE value END AS value
  FROM fin_statements),
best AS (SELECT ticker, item, min(rk) AS rk FROM s GROUP BY ticker, item),
chosen AS (SELECT s.* FROM s JOIN best USING (ticker, item, rk)),
periods AS (SELECT DISTINCT ticker, period_end FROM fin_statements),
wide AS (
  SELECT p.ticker, p.period_end,
    max(value) FILTER (WHERE item = 'Total Revenue') AS total_revenue,
    max(value) FILTER (WHERE item = 'Net Income') AS net_income,
    max(value) FILTER (WHERE item = 'Operating Cash Flow') AS operating_cash_flow,
    max(value) FILTER (WHERE item = 'Free Cash Flow') AS free_cash_flow,
    max(value) FILTER (WHERE item = 'Operating Income') AS operating_income,
    max(value) FILTER (WHERE item = 'Current Assets') AS current_assets,
    max(value) FILTER (WHERE item = 'Current Liabilities') AS current_liabilities,
    max(value) FILTER (WHERE item = 'Total Debt') AS total_debt,
    max(value) FILTER (WHERE item = 'Stockholders Equity') AS stockholders_equity
  FROM periods p LEFT JOIN chosen c USING (ticker, period_end)
  GROUP BY p.ticker, p.period_end)"""

FUNDAMENTALS_WIDE_SQL = "WITH " + FUNDAMENTALS_WIDE_SQL_CTE + " SELECT * FROM wide"

SCORECARD_SQL = ("WITH " + FUNDAMENTALS_WIDE_SQL_CTE + """,
ranked AS (
  SELECT ticker, period_end,
    coalesce(total_revenue, 0) AS rev, coalesce(net_income, 0) AS ni,
    coalesce(operating_cash_flow, 0) AS ocf, coalesce(free_cash_flow, 0) AS fcf,
    coalesce(operating_income, 0) AS oi, coalesce(current_assets, 0) AS ca,
    coalesce(current_liabilities, 0) AS cl, coalesce(total_debt, 0) AS debt,
    coalesce(stockholders_equity, 0) AS eq,
    row_number() OVER (PARTITION BY ticker ORDER BY period_end DESC) AS rn
  FROM wide),
pairs AS (
  SELECT q.ticker, q.period_end AS latest_date, p.period_end AS previous_date,
    q.rev > p.rev AS f1, q.ni > 0 AS f2, q.ni > p.ni AS f3, q.ocf > 0 AS f4, q.ocf > q.ni AS f5,
    q.fcf > 0 AS f6,
    (CASE WHEN q.rev > 0 THEN q.oi / q.rev ELSE -1 END) > (CASE WHEN p.rev > 0 THEN p.oi / p.rev ELSE -1 END)
      AS f7,
    (CASE WHEN q.cl > 0 THEN q.ca / q.cl ELSE 0 END) > 1.2 AS f8,
    q.debt < p.debt AS f9,
    (CASE WHEN q.eq > 0 THEN q.ni / q.eq ELSE -1 END) > 0.03 AS f10
  FROM ranked q LEFT JOIN ranked p ON p.ticker = q.ticker AND p.rn = 2
  WHERE q.rn = 1),
flags AS (
  SELECT ticker, latest_date, previous_date,
    CASE WHEN previous_date IS NOT NULL THEN f1 END AS r1, CASE WHEN previous_date IS NOT NULL THEN f2 END AS r2,
    CASE WHEN previous_date IS NOT NULL THEN f3 END AS r3, CASE WHEN previous_date IS NOT NULL THEN f4 END AS r4,
    CASE WHEN previous_date IS NOT NULL THEN f5 END AS r5, CASE WHEN previous_date IS NOT NULL THEN f6 END AS r6,
    CASE WHEN previous_date IS NOT NULL THEN f7 END AS r7, CASE WHEN previous_date IS NOT NULL THEN f8 END AS r8,
    CASE WHEN previous_date IS NOT NULL THEN f9 END AS r9, CASE WHEN previous_date IS NOT NULL THEN f10 END AS r10
  FROM pairs),
scored AS (
  SELECT *, CAST(r1 AS INT) + CAST(r2 AS INT) + CAST(r3 AS INT) + CAST(r4 AS INT) + CAST(r5 AS INT)
            + CAST(r6 AS INT) + CAST(r7 AS INT) + CAST(r8 AS INT) + CAST(r9 AS INT) + CAST(r10 AS INT) AS score
  FROM flags)
SELECT *, CASE WHEN score >= 7 THEN 'UP' ELSE 'NOT_UP' END AS predicted_class FROM scored""")

# Every quarter with an earlier one: figures now and before (``p_``), and the ten rules with missing figures as zero.
QUARTER_RULES_SQL_CTE = FUNDAMENTALS_WIDE_SQL_CTE + """,
lagged AS (
  SELECT *, lag(total_revenue) OVER w AS p_revenue, lag(net_income) OVER w AS p_income, lag(operating_income) OVER w AS p_operating,
         lag(total_debt) OVER w AS p_debt, row_number() OVER w AS number, lead(period_end) OVER w IS NULL AS latest
  FROM wide WINDOW w AS (PARTITION BY ticker ORDER BY period_end)),
filled AS (
  SELECT ticker, period_end, coalesce(total_revenue, 0) AS rev, coalesce(net_income, 0) AS ni, coalesce(operating_cash_flow, 0) AS ocf,
         coalesce(free_cash_flow, 0) AS fcf, coalesce(operating_income, 0) AS oi, coalesce(current_assets, 0) AS ca,
         coalesce(current_liabilities, 0) AS cl, coalesce(total_debt, 0) AS debt, coalesce(stockholders_equity, 0) AS eq,
         coalesce(p_revenue, 0) AS p_rev, coalesce(p_income, 0) AS p_ni, coalesce(p_operating, 0) AS p_oi, coalesce(p_debt, 0) AS p_d
  FROM lagged WHERE number > 1),
rules AS (
  SELECT ticker, period_end, rev > p_rev AS r1, ni > 0 AS r2, ni > p_ni AS r3, ocf > 0 AS r4, ocf > ni AS r5, fcf > 0 AS r6,
         (CASE WHEN rev > 0 THEN oi / rev ELSE -1 END) > (CASE WHEN p_rev > 0 THEN p_oi / p_rev ELSE -1 END) AS r7,
         (CASE WHEN cl > 0 THEN ca / cl ELSE 0 END) > 1.2 AS r8, debt < p_d AS r9,
         (CASE WHEN eq > 0 THEN ni / eq ELSE -1 END) > 0.03 AS r10
  FROM filled),
scores AS (
  SELECT *, r1::INT + r2::INT + r3::INT + r4::INT + r5::INT + r6::INT + r7::INT + r8::INT + r9::INT + r10::INT AS score FROM rules)"""

SCORECARD_GAP_SQL = ("WITH " + QUARTER_RULES_SQL_CTE + """,
open_rules AS (
  SELECT ticker, period_end,
         [total_revenue IS NULL OR p_revenue IS NULL, net_income IS NULL, net_income IS NULL OR p_income IS NULL,
          operating_cash_flow IS NULL, operating_cash_flow IS NULL OR net_income IS NULL, free_cash_flow IS NULL,
          operating_income IS NULL OR total_revenue IS NULL OR p_operating IS NULL OR p_revenue IS NULL,
          current_assets IS NULL OR current_liabilities IS NULL, total_debt IS NULL OR p_debt IS NULL,
          net_income IS NULL OR stockholders_equity IS NULL] AS opened,
         (total_revenue IS NULL)::INT + (net_income IS NULL)::INT + (operating_cash_flow IS NULL)::INT + (free_cash_flow IS NULL)::INT
         + (operating_income IS NULL)::INT + (current_assets IS NULL)::INT + (current_liabilities IS NULL)::INT
         + (total_debt IS NULL)::INT + (stockholders_equity IS NULL)::INT + (p_revenue IS NULL)::INT + (p_income IS NULL)::INT
         + (p_operating IS NULL)::INT + (p_debt IS NULL)::INT AS missing_figures
  FROM lagged WHERE latest AND number > 1),
counted AS (
  SELECT ticker, score, missing_figures, len(list_filter(opened, lambda o: o))::INT AS open_rules,
         len(list_filter(list_zip([r1, r2, r3, r4, r5, r6, r7, r8, r9, r10], opened), lambda p: p[1] AND NOT p[2]))::INT AS sure_score
  FROM scores JOIN open_rules USING (ticker, period_end))
SELECT ticker, score, CASE WHEN score >= 7 THEN 'UP' ELSE 'NOT_UP' END AS predicted_class, missing_figures, open_rules, sure_score,
       CASE WHEN sure_score >= 7 THEN 'UP' WHEN sure_score + open_rules < 7 THEN 'NOT_UP' ELSE 'OPEN' END AS sure_class
FROM counted""")

RULE_VALUE_SQL = ("WITH " + QUARTER_RULES_SQL_CTE + ", " + TECHNICAL_ROWS_SQL_CTE + """,
entries AS (
  SELECT s.ticker, s.period_end, arg_min_null(l.target, l.date) AS target, arg_min_null(l.future_return, l.date) AS future_return
  FROM scores s JOIN labelled l ON l.ticker = s.ticker AND l.date BETWEEN s.period_end + 90 AND s.period_end + 100
  GROUP BY s.ticker, s.period_end),
judged AS (
  SELECT e.target, e.future_return, r1, r2, r3, r4, r5, r6, r7, r8, r9, r10, score >= 7 AS stage2
  FROM entries e JOIN scores USING (ticker, period_end) WHERE e.target IS NOT NULL),
long AS (SELECT * FROM judged UNPIVOT (passes FOR rule IN (r1, r2, r3, r4, r5, r6, r7, r8, r9, r10, stage2))),
names AS (SELECT unnest(['r1', 'r2', 'r3', 'r4', 'r5', 'r6', 'r7', 'r8', 'r9', 'r10', 'stage2']) AS rule)
SELECT rule, count(*) FILTER (WHERE passes) AS passed, count(*) FILTER (WHERE NOT passes) AS failed,
       avg(target) FILTER (WHERE passes) AS passed_hit_rate, avg(target) FILTER (WHERE NOT passes) AS failed_hit_rate,
       avg(future_return) FILTER (WHERE passes) AS passed_return, avg(future_return) FILTER (WHERE NOT passes) AS failed_return
FROM names LEFT JOIN long USING (rule) GROUP BY rule""")

RULE_HISTORY_SQL = ("WITH " + FUNDAMENTALS_WIDE_SQL_CTE + """,
lagged AS (
  SELECT *, lag(total_revenue) OVER w AS p_rev, lag(net_income) OVER w AS p_ni,
         lag(operating_income) OVER w AS p_oi, lag(total_debt) OVER w AS p_debt
  FROM wide WINDOW w AS (PARTITION BY ticker ORDER BY period_end)),
scored AS (
  SELECT ticker, period_end,
    (CASE WHEN total_revenue > p_rev THEN 1 ELSE 0 END)
    + (CASE WHEN net_income > 0 THEN 1 ELSE 0 END)
    + (CASE WHEN net_income > p_ni THEN 1 ELSE 0 END)
    + (CASE WHEN operating_cash_flow > 0 THEN 1 ELSE 0 END)
    + (CASE WHEN operating_cash_flow > net_income THEN 1 ELSE 0 END)
    + (CASE WHEN free_cash_flow > 0 THEN 1 ELSE 0 END)
    + (CASE WHEN total_revenue > 0 AND p_rev > 0 AND operating_income / total_revenue > p_oi / p_rev
            THEN 1 ELSE 0 END)
    + (CASE WHEN current_liabilities > 0 AND current_assets / current_liabilities > 1.2 THEN 1 ELSE 0 END)
    + (CASE WHEN total_debt < p_debt THEN 1 ELSE 0 END)
    + (CASE WHEN stockholders_equity > 0 AND net_income / stockholders_equity > 0.03 THEN 1 ELSE 0 END)
      AS total_score
  FROM lagged)
SELECT *, CASE WHEN total_score >= 7 THEN 'UP' ELSE 'NOT_UP' END AS step2_prediction FROM scored""")

# Every figure of MATRIX_FIGURES from the first statement that has its item for the ticker.
FUNDAMENTALS_MATRIX_SQL = ("WITH " + UNIVERSE_SQL_CTE + """,
s AS (
  SELECT ticker, period_end, item,
         CASE statement WHEN 'income' THEN 0 WHEN 'balance' THEN 1 WHEN 'cash_flow' THEN 2 END AS rk,
         CASE WHEN (NOT isfinite(value) AND NOT isinf(value)) THEN NULL ELSE value END AS value
  FROM fin_statements SEMI JOIN tickers USING (ticker)),
best AS (SELECT ticker, item, min(rk) AS rk FROM s GROUP BY ticker, item),
chosen AS (SELECT s.* FROM s JOIN best USING (ticker, item, rk)),
reporting AS (SELECT DISTINCT ticker FROM s WHERE item IN (""" + ", ".join(
    f"'{fund.item_name(f)}'" for f in params.MATRIX_FIGURES) + """))
SELECT p.ticker, p.period_end, """ + ", ".join(
    f"max(value) FILTER (WHERE item = '{fund.item_name(f)}') AS {f}" for f in params.MATRIX_FIGURES) + """
FROM (SELECT DISTINCT ticker, period_end FROM s) p SEMI JOIN reporting USING (ticker)
LEFT JOIN chosen c ON c.ticker = p.ticker AND c.period_end = p.period_end
GROUP BY p.ticker, p.period_end""")
