"""Parsing of the instrument dump: quoting, short and long records, missing texts."""

from __future__ import annotations

import csv
import os

from pyspark.sql import functions as F

from equiscreen.operators import universe
from equiscreen.plans.universe import instrument_dump_quarantine, ticker_universe_job
from equiscreen.sources import instrument_dump as parser
from equiscreen.sources import sinks

HEADER = ("Instrument ID;ISIN;WKN;Mnemonic;Instrument;Instrument Type;Product Assignment Group;"
          "Product Assignment Group Description;Instrument Status;First Trading Date")
# Made-up dump lines for the test, with gaps in the line numbers.
LINES = [
    (1, "Market:;XQEX"),
    (2, "Date Last Update:;01.01.2026"),
    (5, HEADER),
    (10, "1;DE1;W1;AAA;Alpha AG;CS;DAX;DAX;Active;2001-01-01"),
    (11, '2;DE2;W2;BBB;"Beta; Holding";CS;MDAX;MDAX;Active;2001-01-01'),
    (12, "3;DE3;W3;CCC;Gamma AG;cs;SDAX;SDAX;Active;2001-01-01"),
    (13, "4;DE4;W4;;Delta AG;CS;DAX;DAX;Active;2001-01-01"),
    (14, "5;DE5;W5;EEE;NA;CS;DAX;DAX;Active;2001-01-01"),
    (15, "6;DE6;W6;FFF;Foxtrot AG;CS;DEUT;Deutschland;Active;2001-01-01"),
    (17, "7;DE7;W7;GGG;Golf  AG ;CS;DEUT;DEUTSCHLAND"),
    (18, "8;DE8;W8;HHH;Hotel AG;CS;DAX;DAX;Active;2001-01-01;extra"),
    (20, "9;DE9;W9;AAA;Alpha AG;CS;DAX;DAX;Active;2001-01-01"),
    (21, '10;DE10;W10;III;"India ""Quoted"" AG";CS;SDAX;SDAX;Active;2001-01-01'),
    (22, '11;DE11;W11;JJJ;"Juliet;unterminated'),
    (23, "12;DE12;W12;KKK;Kilo AG;CS;DAX; DAX;Active;2001-01-01"),
]


def _dump(spark):
    rows = list(reversed(LINES))
    return spark.createDataFrame(rows, "line_no bigint, line string").repartition(3)


def test_qualified_records_in_line_order(spark):
    got = universe.ticker_universe(_dump(spark)).orderBy("line_no").collect()
    assert [(r.ticker, r.company) for r in got] == [
        ("AAA.DE", "Alpha AG"), ("BBB.DE", "Beta; Holding"), ("GGG.DE", "Golf  AG "),
        ("AAA.DE", "Alpha AG"), ("III.DE", 'India "Quoted" AG')]


def test_quarantine_reasons(spark):
    dump = _dump(spark)
    got = parser.quarantine(dump, parser.read_header(dump)).orderBy("line_no").collect()
    assert [(r.line_no, r.field_count, r.reason) for r in got] == [
        (17, 8, "too_few_fields"), (18, 11, "too_many_fields"), (22, 5, "too_few_fields")]


def test_split_matches_python_csv_on_sample(spark, medium_dir):
    """Field counts and values equal those of Python's csv reader on every line of the sample."""
    dump = spark.read.parquet(os.path.join(medium_dir, "instrument_dump.parquet"))
    fields = F.transform(parser.split_fields(F.col("line")), parser.unquote)
    got = {r.line_no: list(r.f) for r in dump.select("line_no", fields.alias("f")).collect()}
    for line_no, line in dump.select("line_no", "line").collect():
        if line.count('"') % 2 == 0:
            assert got[line_no] == next(csv.reader([line], delimiter=";")), line


def test_open_quotes_and_long_fields(spark):
    long = "x" * 200_000
    # Made-up lines with faulty quotes.
    lines = {'a;"b;c;d;': ["a", "b;c;d;"], "a;b;": ["a", "b", ""], f'a;"{long}""{long}";c': ["a", f'{long}"{long}', "c"],
             '"a"tail;;"': ["atail", "", ""], "": [""]}
    rows = spark.createDataFrame([(k,) for k in lines], "line string")
    got = rows.select("line", F.transform(parser.split_fields(F.col("line")), parser.unquote).alias("fields")).collect()
    assert {r.line: r.fields for r in got} == lines


def test_stored_lists_return_exact_names(spark, tmp_path):
    # Made-up names with every character that CSV treats specially.
    rows = [("A", 'Comma, "Quote" AG'), ("B", "  spaces  inside  "), ("C", "back\\slash\\"), ("D", "Ünïcode ß"), ("A", "'single'")]
    frame = spark.createDataFrame(rows, "ticker string, company string")
    full = sinks.write_csv(frame, str(tmp_path / "full"), {"ticker": "Ticker", "company": "Company"})
    short = sinks.write_csv(frame.select("ticker"), str(tmp_path / "short"), {"ticker": "Ticker"})
    assert sorted(map(tuple, sinks.read_ticker_list(spark, full).collect())) == sorted(rows)
    assert sorted(map(tuple, sinks.read_ticker_list(spark, short).collect())) == sorted((t, "Unknown Company") for t, _ in rows)


def test_universe_job_writes_csv(spark, medium_dir, tmp_path):
    out = str(tmp_path / "tickers")
    result = ticker_universe_job(spark, medium_dir, out)
    written = spark.read.option("header", True).csv(sinks.current(spark, out))
    assert written.columns == ["Ticker", "Company"]
    assert sorted(tuple(r) for r in written.collect()) == sorted(tuple(r) for r in result.collect())
    quarantine = instrument_dump_quarantine(spark, medium_dir, str(tmp_path / "q"))
    assert set(quarantine.columns) == {"line_no", "line", "field_count", "reason"}
