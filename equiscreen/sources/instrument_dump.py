"""Parser of the exchange's instrument dump.

The dump is a ``;``-separated text file: two preamble lines, a header line,
then one record per line.  It arrives as a table of ``(line_no, line)`` whose
``line_no`` orders the lines but has gaps.  Fields follow CSV quoting: a field
that starts with a double quote may hold ``;`` and a doubled quote stands for
one quote; an unterminated quote runs to the end of the line.

Splitting is one JVM-side regular expression per line, so the parse is a plain
projection that runs in parallel over any number of lines.  Only the three
header lines are brought to the driver, to learn the column positions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equiscreen import params

# One field of a line with a ';' put before it: either quoted (doubled quotes
# inside, closing quote optional at the end of the line, any text after the
# closing quote kept) or unquoted up to the next ';'.  The possessive repeats
# never go back, so neither an open quote nor a very long field costs a retry.
FIELD_PATTERN = r';("[^"]*+(?:""[^"]*+)*+(?:"|$)[^;]*|[^;]*)'
# A quoted field: its inner text and any text after the closing quote.
QUOTED_PATTERN = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"?(.*)$'

PREAMBLE_LINES = 2


def split_fields(line: Column) -> Column:
    """``array<string>`` of the raw (still quoted) fields of a line."""
    return F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(FIELD_PATTERN), F.lit(1))


def unquote(field: Column) -> Column:
    """Field text with CSV quoting removed."""
    inner = F.regexp_extract(field, QUOTED_PATTERN, 1)
    tail = F.regexp_extract(field, QUOTED_PATTERN, 2)
    return F.when(field.startswith('"'),
                  F.concat(F.regexp_replace(inner, '""', '"'), tail)).otherwise(field)


def field_value(field: Column) -> Column:
    """Unquoted field, NULL when empty or one of the missing-value texts."""
    text = unquote(field)
    return F.when((text == "") | text.isin(*params.NA_TOKENS), F.lit(None)).otherwise(text)


@dataclass(frozen=True)
class DumpHeader:
    """The header line of a dump and where the data lines start."""

    header_line_no: int
    names: tuple[str, ...]

    @property
    def width(self) -> int:
        return len(self.names)

    def position(self, name: str) -> int | None:
        """0-based position of a header name, or None if absent."""
        try:
            return self.names.index(name)
        except ValueError:
            return None


def read_header(dump: DataFrame) -> DumpHeader | None:
    """The header: the third line in ``line_no`` order (None if the dump is shorter)."""
    names = F.transform(split_fields(F.col("line")), unquote)
    first = (dump.select("line_no", names.alias("names")).orderBy("line_no")
             .limit(PREAMBLE_LINES + 1).collect())
    if len(first) <= PREAMBLE_LINES:
        return None
    row = first[PREAMBLE_LINES]
    return DumpHeader(int(row["line_no"]), tuple(row["names"]))


def data_lines(dump: DataFrame, header: DumpHeader) -> DataFrame:
    """Lines after the header with their raw fields and field count."""
    fields = split_fields(F.col("line"))
    return (dump.filter(F.col("line_no") > header.header_line_no)
            .select("line_no", "line", fields.alias("fields"))
            .withColumn("field_count", F.size("fields")))


def records(dump: DataFrame, header: DumpHeader, columns: dict[str, str]) -> DataFrame:
    """Parsed records: ``line_no`` plus one column per requested header name.

    ``columns`` maps output column name -> header name.  Over-long records are
    skipped; short records get NULL for the missing fields.  A header name that
    is absent gives an all-NULL column.
    """
    lines = data_lines(dump, header).filter(F.col("field_count") <= header.width)
    out = [F.col("line_no")]
    for alias, name in columns.items():
        pos = header.position(name)
        if pos is None:
            out.append(F.lit(None).cast("string").alias(alias))
        else:
            out.append(field_value(F.try_element_at("fields", F.lit(pos + 1))).alias(alias))
    return lines.select(*out)


def quarantine(dump: DataFrame, header: DumpHeader | None) -> DataFrame:
    """Data lines whose field count differs from the header's, with the reason."""
    if header is None:
        return dump.sparkSession.createDataFrame(
            [], "line_no bigint, line string, field_count int, reason string")
    lines = data_lines(dump, header).filter(F.col("field_count") != header.width)
    return lines.select(
        F.col("line_no").cast("bigint").alias("line_no"), "line",
        F.col("field_count").cast("int").alias("field_count"),
        F.when(F.col("field_count") > header.width, F.lit("too_many_fields"))
        .otherwise(F.lit("too_few_fields")).alias("reason"))
