"""Ticker universe jobs: qualified tickers and the quarantine of bad dump lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from equiscreen.operators import universe
from equiscreen.session import table_dir
from equiscreen.sources import instrument_dump as dump_parser
from equiscreen.sources import sinks
from equiscreen.sources.tables import read_table


def qualified_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualified records ``(line_no, ticker, company)`` of the instrument dump."""
    return universe.ticker_universe(read_table(spark, data_dir, "instrument_dump"))


def qualified_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct qualified tickers with their listed name."""
    return universe.distinct_tickers(qualified_universe(spark, data_dir))


def ticker_universe_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        write: bool = True) -> DataFrame:
    """Parse the dump and publish the qualified ticker list (CSV ``Ticker,Company``).

    Returns ``(ticker, company)`` in line order, repeats kept.
    """
    ordered = qualified_universe(spark, data_dir).orderBy("line_no")
    if write:
        path = table_dir(spark, data_dir, "qualified_tickers", out_dir)
        sinks.write_csv(ordered, path, {"ticker": "Ticker", "company": "Company"})
    return ordered.select("ticker", "company")


def instrument_dump_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               write: bool = True) -> DataFrame:
    """Dump lines whose field count differs from the header's, with the reason.

    Over-long lines are the ones the parser drops; short lines are kept with
    NULLs but reported so each new dump can be checked.
    """
    dump = read_table(spark, data_dir, "instrument_dump")
    bad = dump_parser.quarantine(dump, dump_parser.read_header(dump))
    if write:
        path = table_dir(spark, data_dir, "instrument_quarantine", out_dir)
        return sinks.read_parquet_table(
            spark, sinks.publish(bad, path), "line_no bigint, line string, field_count int, reason string")
    return bad


# DuckDB statements of what the universe jobs return, over the raw tables.
# ``dump_fields`` splits every line into its raw fields (a ';' is prepended so
# each field follows one); ``records`` unquotes them and maps empty fields and
# the missing-value texts to NULL; ``tickers`` is one row per qualified ticker.
UNIVERSE_SQL_CTE = r"""
dump_fields AS (
  SELECT line_no, line, row_number() OVER (ORDER BY line_no) AS pos,
         regexp_extract_all(';' || line, ';("(?:[^"]|"")*(?:"|$)[^;]*|[^;]*)', 1) AS raw
  FROM instrument_dump),
dump_header AS (
  SELECT line_no AS header_no, len(raw) AS width,
         list_transform(raw, lambda f: CASE WHEN starts_with(f, '"')
           THEN replace(regexp_extract(f, '^"((?:[^"]|"")*)"?(.*)$', 1), '""', '"')
                || regexp_extract(f, '^"((?:[^"]|"")*)"?(.*)$', 2) ELSE f END) AS names
  FROM dump_fields WHERE pos = 3),
unquoted AS (
  SELECT d.line_no, list_transform(d.raw, lambda f: CASE WHEN starts_with(f, '"')
           THEN replace(regexp_extract(f, '^"((?:[^"]|"")*)"?(.*)$', 1), '""', '"')
                || regexp_extract(f, '^"((?:[^"]|"")*)"?(.*)$', 2) ELSE f END) AS vals, h.names
  FROM dump_fields d, dump_header h
  WHERE d.line_no > h.header_no AND len(d.raw) <= h.width),
records AS (
  SELECT line_no,
         vals[list_position(names, 'Mnemonic')] AS mnemonic,
         vals[list_position(names, 'Instrument')] AS instrument,
         vals[list_position(names, 'Instrument Type')] AS instrument_type,
         vals[list_position(names, 'Product Assignment Group Description')] AS product_group
  FROM unquoted),
cleaned AS (
  SELECT line_no,
         CASE WHEN mnemonic = '' OR mnemonic IN ('NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '#N/A')
              THEN NULL ELSE mnemonic END AS mnemonic,
         CASE WHEN instrument = '' OR instrument IN ('NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '#N/A')
              THEN NULL ELSE instrument END AS instrument,
         instrument_type, product_group
  FROM records),
universe AS (
  SELECT line_no, mnemonic || '.DE' AS ticker, instrument AS company FROM cleaned
  WHERE mnemonic IS NOT NULL AND instrument IS NOT NULL AND instrument_type = 'CS'
    AND product_group IN ('DAX', 'MDAX', 'SDAX', 'DEUTSCHLAND')),
tickers AS (
  SELECT ticker, arg_min(company, line_no) AS listed_name FROM universe GROUP BY ticker)"""

TICKER_UNIVERSE_SQL = "WITH " + UNIVERSE_SQL_CTE + " SELECT ticker, company FROM universe ORDER BY line_no"

DUMP_QUARANTINE_SQL = ("WITH " + UNIVERSE_SQL_CTE + """
SELECT d.line_no, d.line, CAST(len(d.raw) AS INTEGER) AS field_count,
       CASE WHEN len(d.raw) > h.width THEN 'too_many_fields' ELSE 'too_few_fields' END AS reason
FROM dump_fields d, dump_header h
WHERE d.line_no > h.header_no AND len(d.raw) <> h.width""")
