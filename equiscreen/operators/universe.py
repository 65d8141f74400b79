"""The qualified ticker universe.

A ticker qualifies when its dump record has a mnemonic and a name, is a common
stock (type ``CS``) and belongs to one of the German product groups.  Values are
compared exactly, with no trimming or case folding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiscreen import params
from equiscreen.sources import instrument_dump as dump_parser

DUMP_COLUMNS = {
    "mnemonic": params.DUMP_MNEMONIC,
    "instrument": params.DUMP_INSTRUMENT,
    "instrument_type": params.DUMP_TYPE,
    "product_group": params.DUMP_GROUP,
}


def instruments(dump: DataFrame) -> DataFrame:
    """Parsed instrument records: line_no, mnemonic, instrument, instrument_type, product_group."""
    header = dump_parser.read_header(dump)
    if header is None:
        return dump.sparkSession.createDataFrame(
            [], "line_no bigint, mnemonic string, instrument string, "
                "instrument_type string, product_group string")
    return dump_parser.records(dump, header, DUMP_COLUMNS)


def qualify_instruments(records: DataFrame) -> DataFrame:
    """Qualified records as ``(line_no, ticker, company)``; repeats are kept."""
    kept = records.filter(
        F.col("mnemonic").isNotNull() & F.col("instrument").isNotNull()
        & (F.col("instrument_type") == params.QUALIFIED_TYPE)
        & F.col("product_group").isin(*params.QUALIFIED_GROUPS))
    return kept.select(
        "line_no",
        F.concat(F.col("mnemonic"), F.lit(params.TICKER_SUFFIX)).alias("ticker"),
        F.col("instrument").alias("company"))


def ticker_universe(dump: DataFrame) -> DataFrame:
    """Qualified records in line order: ``(line_no, ticker, company)``."""
    return qualify_instruments(instruments(dump))


def distinct_tickers(universe: DataFrame) -> DataFrame:
    """One row per qualified ticker with the company of its first record in line order."""
    return (universe.groupBy("ticker")
            .agg(F.min_by("company", "line_no").alias("listed_name")))
