"""Strict parsing of delivered sales CSV files held as lines.

Input is one row per physical line: ``file_name``, ``line_no`` (from 1) and
``line``. Line 1 of a file is its header. The header is matched by name, never
by position: it must name each required column exactly once (extra names are
ignored). Data lines are split on commas outside double quotes (a doubled quote
inside quotes is a literal quote); a line is accepted when it has as many
fields as the header and every required field is non-empty and parses. Text is
kept exactly as delivered, spaces included.

Everything is Spark SQL expressions over the line column (regular expressions,
arrays and typed ``try_`` casts), so parsing runs inside whole-stage code
generation on the executors. Headers, one row per file, are joined back onto
the lines by file name; Spark broadcasts them when their measured size allows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropscope.model import CSV_COLUMNS
from dropscope.session import materialize

# A whole line of well-formed fields: quoted ("..." with "" inside) or bare.
_FIELD = '(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_LINE_OK = f"^{_FIELD}(?:,{_FIELD})*+\\z"
# One field with the comma before it. Matching over "," + line makes every
# match non-empty, so empty fields are found too, in one linear pass.
_NEXT_FIELD = f",({_FIELD})"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_INTEGER = r"^-?[0-9]+\z"
_MONEY = r"^-?[0-9]+(\.[0-9]{1,2})?\z"

# Types of the eleven typed columns; the rest are kept as text.
TYPES = {"date": "date", "units_sold": "bigint", "unit_price": "decimal(10,2)",
         "revenue": "decimal(18,2)", "cost": "decimal(18,2)"}
TEXT = [c for c in CSV_COLUMNS if c not in TYPES]


def clean_line(line: Column, line_no: Column) -> Column:
    """Drop one trailing carriage return, and a byte-order mark opening line 1."""
    no_cr = F.regexp_replace(line, r"\r\z", "")
    return F.when(line_no == 1, F.regexp_replace(no_cr, "^﻿", "")).otherwise(no_cr)


def split_fields(line: Column) -> Column:
    """Fields of a well-formed CSV line, unquoted, as an array of strings."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_NEXT_FIELD), 1)
    return F.transform(raw, lambda f: F.when(
        f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
        F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))


def headers(lines: DataFrame, required: Sequence[str] = CSV_COLUMNS) -> DataFrame:
    """One row per file: its header names and whether they name each required column once."""
    names, ok = header_columns(clean_line(F.col("line"), F.col("line_no")), required)
    return lines.where(F.col("line_no") == 1).select("file_name", names.alias("names")).withColumn("header_ok", ok)


def header_columns(header: Column, required: Sequence[str] = CSV_COLUMNS) -> tuple[Column, Column]:
    """The names in a header line, and whether the column ``names`` has each required one once."""
    ok = reduce(lambda a, b: a & b, [F.size(F.filter(F.col("names"), _equals(name))) == 1 for name in required])
    return split_fields(header), ok


def _equals(value: str):
    return lambda x: x == F.lit(value)


def parsed_lines(lines: DataFrame, required: Sequence[str] = CSV_COLUMNS) -> DataFrame:
    """Every data line (line_no > 1) with its typed fields and its verdict.

    Columns: file_name, line_no, blank, header_ok, the typed columns, and
    ``reason``: null for an accepted line, else the first failed check
    ('bad_header', 'malformed_quotes', 'field_count', 'empty_field',
    'bad_date', 'bad_units', 'bad_money'). Blank lines carry reason 'blank'.
    """
    text = clean_line(F.col("line"), F.col("line_no"))
    body = lines.where(F.col("line_no") > 1).select("file_name", "line_no", text.alias("_text"))
    return judged_lines(body.join(headers(lines, required), "file_name", "left"), ["file_name", "line_no"], required)


def judged_lines(joined: DataFrame, keep: Sequence[str], required: Sequence[str] = CSV_COLUMNS) -> DataFrame:
    """Typed fields and verdict of data lines (``_text``) that have their file's header (``names``, ``header_ok``).

    Returns the columns ``keep``, then those of ``parsed_lines`` from ``blank`` on.
    """
    # The split is computed once per line: a generator is a boundary filters are
    # not pushed through, so later uses of the fields do not repeat the regex.
    fields = F.explode(F.array(split_fields(F.col("_text")))).alias("_fields")
    joined = joined.select("*", fields).withColumn("header_ok", F.coalesce("header_ok", F.lit(False)))

    def raw(name: str) -> Column:
        return F.get(F.col("_fields"), (F.array_position(F.col("names"), F.lit(name)) - 1).cast("int"))

    values = {name: raw(name) for name in required}
    typed = {
        "date": F.when(F.regexp_like(values["date"], F.lit(_DATE)), F.try_to_date(values["date"], "yyyy-MM-dd")),
        "units_sold": F.when(F.regexp_like(values["units_sold"], F.lit(_INTEGER)), values["units_sold"].try_cast("bigint")),
    }
    for money in ("unit_price", "revenue", "cost"):
        typed[money] = F.when(F.regexp_like(values[money], F.lit(_MONEY)), values[money].try_cast(TYPES[money]))
    empty = reduce(lambda a, b: a | b, [F.coalesce(values[n] == F.lit(""), F.lit(True)) for n in required])
    blank = F.col("_text") == F.lit("")
    reason = (F.when(blank, F.lit("blank"))
              .when(~F.col("header_ok"), F.lit("bad_header"))
              .when(~F.regexp_like(F.col("_text"), F.lit(_LINE_OK)), F.lit("malformed_quotes"))
              .when(F.size("_fields") != F.size("names"), F.lit("field_count"))
              .when(empty, F.lit("empty_field"))
              .when(typed["date"].isNull(), F.lit("bad_date"))
              .when(typed["units_sold"].isNull(), F.lit("bad_units"))
              .when(typed["unit_price"].isNull() | typed["revenue"].isNull() | typed["cost"].isNull(),
                    F.lit("bad_money")))
    out_cols = [typed[c].alias(c) if c in typed else values[c].alias(c) for c in required]
    return joined.select(*keep, blank.alias("blank"), "header_ok", *out_cols,
                         reason.alias("reason"))


def accepted_rows(parsed: DataFrame, required: Sequence[str] = CSV_COLUMNS) -> DataFrame:
    """Accepted data lines with file_name, line_no and the typed columns."""
    return parsed.where(F.col("reason").isNull()).select("file_name", "line_no", *required)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Quarantine: every non-blank data line that was refused, with its reason."""
    return parsed.where(F.col("reason").isNotNull() & ~F.col("blank")).select("file_name", "line_no", "reason")


def file_audit(lines: DataFrame, required: Sequence[str] = CSV_COLUMNS) -> DataFrame:
    """Per file: header validity and counts of data, blank, accepted and rejected lines."""
    parsed = parsed_lines(lines, required)
    per_file = parsed.groupBy("file_name").agg(
        F.count_if(~F.col("blank")).alias("data_lines"),
        F.count_if(F.col("blank")).alias("blank_lines"),
        F.count_if(F.col("reason").isNull()).alias("accepted"))
    files = lines.select("file_name").distinct()
    hdr = headers(lines, required).select("file_name", "header_ok")
    out = files.join(hdr, "file_name", "left").join(per_file, "file_name", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "file_name", F.coalesce("header_ok", F.lit(False)).alias("header_ok"),
        F.coalesce("data_lines", zero).alias("data_lines"), F.coalesce("blank_lines", zero).alias("blank_lines"),
        F.coalesce("accepted", zero).alias("accepted"),
        (F.coalesce("data_lines", zero) - F.coalesce("accepted", zero)).alias("rejected"))


def csv_scan(lines: DataFrame, required: Sequence[str] = CSV_COLUMNS) -> DataFrame:
    """Strict read: a file loads only when its header is valid and every data line is accepted.

    Lines are parsed once; the parsed rows are kept while the bad files are found.
    """
    parsed = materialize(parsed_lines(lines, required))
    bad_files = parsed.where(F.col("reason").isNotNull() & ~F.col("blank")).select("file_name").distinct()
    good_hdr = headers(lines, required).where(F.col("header_ok")).select("file_name")
    good = good_hdr.join(bad_files, "file_name", "left_anti")
    return accepted_rows(parsed, required).join(good, "file_name", "left_semi")
