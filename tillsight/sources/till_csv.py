"""Parsing the tills' raw CSV exports into typed checkout lines.

An export file arrives as rows of ``(file_id, line_no, raw)``: one row per
physical line, bytes as written (GBK). Line 0 of each file is a header naming
the 17 fields in Chinese; field order differs between files, so every data
line is bound to columns through its own file's header.

The parse is JVM expressions only: decode, strip one carriage return, split on
commas outside double quotes with a regular expression, unquote, trim and
try-cast numbers. The per-file header positions are one small row per file;
they are broadcast when the number of files is within a checked bound and
shuffle-joined beyond it (adaptive execution splits a file holding many lines).

A data line is parsed when it has exactly 17 fields and every non-empty
numeric field is a plain number; empty lines are skipped; every other data
line is quarantined with its raw bytes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.schema import INPUT_COLUMNS, INPUT_TYPES, TILL_HEADER_NAMES

# Java charsets such as GBK are accepted by decode() only with this setting on;
# it must stay on until the plan runs.
LEGACY_CHARSETS_CONF = "spark.sql.legacy.javaCharsets"
# With this on, bytes that are no character are marked instead of ending the job.
MARK_BAD_BYTES_CONF = "spark.sql.legacy.codingErrorAction"

# Takes the place of commas between fields; no charset decodes to it.
_BREAK = "\uffff"
# What decoding puts in place of bytes that are no character.
_UNDECODABLE = "\ufffd"
# The white space that is trimmed from numbers and header names.
_BLANKS = " \t\n\x0b\f\r"
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$"

INTEGER_COLUMNS = ["customer_id", "sale_ymd", "sale_month"]
DECIMAL_COLUMNS = ["quantity", "amount", "unit_price"]

# Above this many export files the header table is shuffle-joined, not broadcast.
BROADCAST_MAX_FILES = 200_000


@dataclass
class TillParse:
    """The three outcomes of parsing export lines."""

    lines: DataFrame
    quarantine: DataFrame
    counts: DataFrame


def allow_charset(spark, charset: str) -> None:
    """Turn on Java charsets for the session when ``charset`` needs them."""
    if charset.lower().replace("-", "") not in {"utf8", "usascii", "iso88591", "utf16", "utf16be", "utf16le", "utf32"}:
        spark.conf.set(LEGACY_CHARSETS_CONF, "true")


def decoded(exports: DataFrame, charset: str = "GBK") -> DataFrame:
    """Add ``text``: the line decoded from ``charset``, one trailing CR removed."""
    allow_charset(exports.sparkSession, charset)
    exports.sparkSession.conf.set(MARK_BAD_BYTES_CONF, "true")
    text = F.regexp_replace(F.decode(F.col("raw"), charset), r"\r\z", "")
    return exports.withColumn("text", text)


def split_fields(text: Column) -> Column:
    """CSV fields of a line as written (quotes kept), or null if it is malformed.

    Every second piece between quotes is outside them, and its commas part
    fields. The time this takes grows with the line's length and no more. Lines
    with bytes that are no character are malformed.
    """
    pieces = F.split(text, '"')
    marked = F.transform(pieces, lambda s, i: F.when(i % 2 == 0, F.translate(s, ",", _BREAK)).otherwise(s))
    fields = F.split(F.array_join(marked, '"'), _BREAK)
    inner = lambda f: F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit(""))
    quoted = lambda f: f.startswith('"') & f.endswith('"') & ~inner(f).contains('"')
    well_formed = F.forall(fields, lambda f: ~f.contains('"') | quoted(f))
    return F.when((F.size(pieces) % 2 == 1) & ~text.contains(_UNDECODABLE) & well_formed, fields)


def unquote(field: Column) -> Column:
    """A field's value: quotes removed, doubled quotes undone, empty as null."""
    inner = F.regexp_replace(F.substring(field, 2, F.length(field) - 2), '""', '"')
    value = F.when(field.startswith('"') & (F.length(field) >= 2), inner).otherwise(field)
    return F.when(value != "", value)


def _blank_trimmed(value: Column) -> Column:
    return F.btrim(value, F.lit(_BLANKS))


def header_positions(decoded_lines: DataFrame) -> DataFrame:
    """(file_id, pos): for each of the 17 columns, its 1-based field position in the file.

    A file whose header lacks a name, or names one twice, gets a null ``pos``.
    """
    names = F.transform(split_fields(F.col("text")), lambda f: _blank_trimmed(unquote(f)))
    mapping = F.create_map(*[x for k, v in TILL_HEADER_NAMES.items() for x in (F.lit(k), F.lit(v))])
    canonical = F.transform(F.col("names"), lambda n: F.coalesce(mapping[n], F.lit("")))
    headers = decoded_lines.where(F.col("line_no") == 0).select("file_id", names.alias("names"))
    bound = headers.select("file_id", canonical.alias("cols"))
    positions = F.array(*[F.array_position(F.col("cols"), F.lit(c)).cast("int") for c in INPUT_COLUMNS])
    complete = (F.size(F.array_distinct(F.filter("cols", lambda c: c != ""))) == len(INPUT_COLUMNS)) & (
        F.size("cols") == len(INPUT_COLUMNS)
    )
    return bound.select("file_id", F.when(complete, positions).alias("pos"))


def _typed(name: str, value: Column) -> tuple[Column, Column]:
    """The typed value of field ``name`` and whether it parsed."""
    if name in INTEGER_COLUMNS or name in DECIMAL_COLUMNS:
        trimmed = _blank_trimmed(value)
        pattern = _INTEGER if name in INTEGER_COLUMNS else _DECIMAL
        empty = value.isNull() | (trimmed == "")
        cast = trimmed.try_cast(INPUT_TYPES[name])
        ok = empty | (trimmed.rlike(pattern) & cast.isNotNull())
        return F.when(~empty, cast), ok
    return value, F.lit(True)


def _once(value: Column, body) -> Column:
    """``body(v)`` with ``value`` bound to a lambda variable.

    Projections referencing one costly expression many times get it inlined
    at every reference; a lambda variable is computed once per row instead.
    """
    return F.transform(F.array(value), body)[0]


def _typed_line(vals: Column) -> Column:
    """Struct of ``ok`` plus the 17 typed columns, from the bound field values."""
    typed, ok_all = [], vals.isNotNull()
    for i, name in enumerate(INPUT_COLUMNS):
        value, ok = _typed(name, vals[i])
        typed.append(value.cast(INPUT_TYPES[name]).alias(name))
        ok_all = ok_all & ok
    return F.struct(F.coalesce(ok_all, F.lit(False)).alias("ok"), *typed)


def parse_line(fields: Column, pos: Column) -> Column:
    """Bind a line's CSV fields through its file's header positions and type them."""

    def bind(r: Column) -> Column:
        f, p = r["fields"], r["pos"]
        shaped = p.isNotNull() & f.isNotNull() & (F.size(f) == len(INPUT_COLUMNS))
        vals = F.when(shaped, F.transform(p, lambda q: unquote(F.try_element_at(f, q))))
        return _once(vals, _typed_line)

    return _once(F.struct(fields.alias("fields"), pos.alias("pos")), bind)


def parse_till_exports(
    exports: DataFrame,
    charset: str = "GBK",
    broadcast_max_files: int = BROADCAST_MAX_FILES,
    keep: Callable[[DataFrame], DataFrame] = lambda outcomes: outcomes,
) -> TillParse:
    """Parse export lines into checkout lines, quarantine and counts (see module docstring).

    All three are read from one table of outcomes. ``keep`` may store that
    table and return it, so that lines are parsed once.
    """
    lines = decoded(exports, charset)
    positions = header_positions(lines)
    if positions.count() <= broadcast_max_files:
        positions = F.broadcast(positions)
    data = lines.where(F.col("line_no") > 0).withColumn("is_empty", F.length("text") == 0)
    classified = data.join(positions, "file_id", "left").select(
        "file_id",
        "line_no",
        "raw",
        "is_empty",
        parse_line(split_fields(F.col("text")), F.col("pos")).alias("r"),
    )
    classified = keep(classified)
    parsed = classified.where(~F.col("is_empty") & F.col("r.ok")).select(
        "file_id", "line_no", *[F.col(f"r.{c}").alias(c) for c in INPUT_COLUMNS]
    )
    quarantine = classified.where(~F.col("is_empty") & ~F.col("r.ok")).select("file_id", "line_no", "raw")
    outcome = (
        F.when(F.col("is_empty"), F.lit("empty")).when(F.col("r.ok"), F.lit("parsed")).otherwise(F.lit("quarantined"))
    )
    counts = classified.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("n_lines"))
    return TillParse(parsed, quarantine, counts)


def _header_flag(text: Column) -> Column:
    """True for a line whose fields are exactly the 17 header names, in any order."""
    names = F.transform(split_fields(text), lambda f: _blank_trimmed(unquote(f)))
    known = F.array(*[F.lit(k) for k in TILL_HEADER_NAMES])
    return F.coalesce(
        (F.size(names) == len(INPUT_COLUMNS))
        & (F.size(F.array_distinct(names)) == len(INPUT_COLUMNS))
        & (F.size(F.array_except(names, known)) == 0),
        F.lit(False),
    )


def read_sales_csv(spark, path: str, encoding: str = "GBK", broadcast_max_files: int = BROADCAST_MAX_FILES) -> TillParse:
    """Read headed till CSV files (one header per file, any field order).

    Spark's CSV reader decodes ``encoding`` and splits the files into lines
    across tasks (quoting off, so each physical line is one value); a line is a
    file's header when its fields are the 17 header names. Data lines are bound
    through their own file's header and typed as in ``parse_till_exports``.
    Quarantined lines keep their file path and text.
    """
    allow_charset(spark, encoding)
    lines = (
        spark.read.format("csv")
        .schema("text string")
        .option("encoding", encoding)
        .option("sep", "\u0001")
        .option("quote", "")
        .option("header", "false")
        .option("nullValue", "\u0000")
        .option("mode", "PERMISSIVE")
        .load(path)
        .select(F.col("_metadata.file_path").alias("file_path"), F.col("text"))
        .where(F.col("text").isNotNull() & (F.length("text") > 0))
        .withColumn("is_header", _header_flag(F.col("text")))
    )
    headers = lines.where("is_header").select(F.col("file_path").alias("file_id"), "text")
    positions = header_positions(headers.withColumn("line_no", F.lit(0)))
    if positions.count() <= broadcast_max_files:
        positions = F.broadcast(positions)
    data = lines.where(~F.col("is_header")).withColumnRenamed("file_path", "file_id")
    classified = data.join(positions, "file_id", "left").select(
        "file_id", "text", parse_line(split_fields(F.col("text")), F.col("pos")).alias("r")
    )
    parsed = classified.where("r.ok").select(*[F.col(f"r.{c}").alias(c) for c in INPUT_COLUMNS])
    quarantine = classified.where(~F.col("r.ok")).select(F.col("file_id").alias("file_path"), "text")
    outcome = F.when(F.col("r.ok"), F.lit("parsed")).otherwise(F.lit("quarantined"))
    counts = classified.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("n_lines"))
    return TillParse(parsed, quarantine, counts)
