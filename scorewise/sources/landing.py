"""Landed CSV files, one row per line: header removal, validation, parsing.

Landed files arrive as a table of raw lines (``line_id``, ``source_file``,
``line_no``, ``landed_at``, ``line``). The text layout is comma-separated and
unquoted, with a header naming the columns. Files may be concatenated, so a
header can repeat mid-file; every line containing ``uid_grade`` is a header.

A data line is split at every comma. A field is valid when, after trimming
white space and control characters at both ends, it is a decimal number
with optional sign, fraction and exponent, or ``NaN`` / ``Infinity`` with an
optional sign. Anything else, an empty field included, makes the line bad.

All checks are built-in array and string expressions: they run row by row
inside the scan's tasks, with no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewise.schema import (
    HEADER_TOKEN, LABEL, SCORING_ATTRIBUTES, SCORING_FIELD_COUNT,
    TRAINING_ATTRIBUTES, TRAINING_FIELD_COUNT,
)

TRAINING = "training"
SCORING = "scoring"

# Characters trimmed from both ends of a field: white space, separators and
# control characters. A byte-order mark (U+FEFF) is deliberately not among them.
_TRIM_CLASS = r"[\s\p{Cc}\p{Z}]"
TRIM_PATTERN = rf"^{_TRIM_CLASS}+|{_TRIM_CLASS}+$"
# The same set spelled out for a plain (non-regex) trim: controls U+0000-U+001F and
# U+007F-U+009F, the space separators U+0020, U+00A0, U+1680, U+2000-U+200A, U+202F,
# U+205F, U+3000, and the line and paragraph separators U+2028, U+2029.
TRIM_CHARS = "".join(chr(c) for c in [
    *range(0x00, 0x21), *range(0x7F, 0xA1), 0x1680, *range(0x2000, 0x200B),
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000])

# A valid field after trimming.
NUMBER_PATTERN = r"^[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity)$"

LINE_COLUMNS = ("line_id", "source_file", "line_no", "line")
QUARANTINE_COLUMNS = ("line_id", "source_file", "line_no", "status", "reason", "bad_field")


def field_count(layout: str) -> int:
    if layout == TRAINING:
        return TRAINING_FIELD_COUNT
    if layout == SCORING:
        return SCORING_FIELD_COUNT
    raise ValueError(f"layout must be {TRAINING!r} or {SCORING!r}, not {layout!r}")


def is_header(line: Column | str = "line") -> Column:
    """True for header lines: the text contains ``uid_grade`` (case-sensitive)."""
    c = F.col(line) if isinstance(line, str) else line
    return c.contains(HEADER_TOKEN)


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """Every non-header line, unchanged; repeated lines stay repeated."""
    return lines.where(~is_header()).select(*LINE_COLUMNS)


def _trimmed_fields(line: Column) -> Column:
    fields = F.split(line, ",", -1)
    return F.transform(fields, lambda x: F.trim(x, F.lit(TRIM_CHARS)))


def good_line_pattern(n_fields: int) -> str:
    """One pattern for a whole good line: ``n_fields`` valid fields.

    Equivalent to splitting and checking each field, but a single regular
    expression pass per line; the per-field work is only done for bad lines.
    """
    number = NUMBER_PATTERN[1:-1]
    field = rf"{_TRIM_CLASS}*+{number}{_TRIM_CLASS}*+"
    return rf"^(?:{field},){{{n_fields - 1}}}{field}\z"


def plain_line_pattern(n_fields: int) -> str:
    """Good lines without blanks whose numbers all begin with a digit, apart from a sign.

    These are nearly all good lines, and this pattern finds them in less time.
    """
    number = r"[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+(?:[eE][+-]?+[0-9]++)?+|NaN|Infinity)"
    return rf"^(?:{number},){{{n_fields - 1}}}+{number}\z"


def is_good_line(layout: str, line: Column | str = "line") -> Column:
    c = F.col(line) if isinstance(line, str) else line
    n_fields = field_count(layout)
    return c.rlike(plain_line_pattern(n_fields)) | c.rlike(good_line_pattern(n_fields))


def _good_fields(line: Column) -> Column:
    """The trimmed fields of a good line, in far less time than trimming each takes.

    Numbers have no blanks inside, so all blanks of a good line can go at once. Nearly all
    lines are visible ASCII characters alone and have none.
    """
    return F.split(F.when(line.rlike("[^!-~]"), F.regexp_replace(line, _TRIM_CLASS, "")).otherwise(line), ",", -1)


def classify_lines(lines: DataFrame, layout: str) -> DataFrame:
    """Judge every non-header line: adds ``status``, ``reason`` and ``bad_field``."""
    n_expected = field_count(layout)
    fields = _trimmed_fields(F.col("line"))
    wrong_count = F.size(fields) != F.lit(n_expected)
    first_bad = F.array_position(F.transform(fields, lambda x: x.rlike(NUMBER_PATTERN)), False)
    good = is_good_line(layout)
    return (lines.where(~is_header())
            .withColumn("status", F.when(good, F.lit("ok")).otherwise(F.lit("bad")))
            .withColumn("reason", F.when(good, F.lit(None).cast("string"))
                        .when(wrong_count, F.lit("field_count")).otherwise(F.lit("bad_value")))
            .withColumn("bad_field", F.when(good | wrong_count, F.lit(None).cast("int"))
                        .otherwise(first_bad.cast("int"))))


def quarantine_report(classified: DataFrame) -> DataFrame:
    """One row per non-header line with its verdict."""
    return classified.select(*QUARANTINE_COLUMNS)


def typed_rows(classified: DataFrame, layout: str, only_ok: bool = True,
               keep: tuple[str, ...] = ()) -> DataFrame:
    """Good lines as typed rows.

    Training: ``line_id``, ``attrs`` (fields 1-122), ``uid_flag`` (field 123).
    Scoring: ``line_id``, ``id`` (first field's trimmed text, as ids can
    exceed 2^53), ``attrs`` (fields 2-123), ``score`` (field 124).
    Columns named in ``keep`` (such as ``source_file``) are carried along.
    """
    ok = classified.where(F.col("status") == "ok") if only_ok else classified
    ok = ok.withColumn("_fields", _good_fields(F.col("line")))
    fields = F.col("_fields")
    if layout == TRAINING:
        n_attr = len(TRAINING_ATTRIBUTES)
        return ok.select(
            "line_id",
            F.slice(fields, 1, n_attr).try_cast("array<double>").alias("attrs"),
            fields[n_attr].try_cast("double").alias(LABEL), *keep)
    n_attr = len(SCORING_ATTRIBUTES)
    return ok.select(
        "line_id",
        fields[0].alias("id"),
        F.slice(fields, 2, n_attr).try_cast("array<double>").alias("attrs"),
        fields[n_attr + 1].try_cast("double").alias("score"), *keep)


def fail_on_bad_lines(classified: DataFrame) -> DataFrame:
    """Make any action over the result fail if a bad line is present.

    The check is a filter that keeps every line, so no later projection or
    filter lets the optimizer skip it.
    """
    message = F.concat(F.lit("bad landed line: line_id="), F.col("line_id").cast("string"),
                       F.lit(" file="), F.col("source_file"), F.lit(" line_no="),
                       F.col("line_no").cast("string"), F.lit(" reason="), F.col("reason"))
    return classified.where(
        F.when(F.col("status") == "bad", F.raise_error(message)).otherwise(F.lit(True)))


def read_lines(lines: DataFrame, layout: str, strict: bool = True) -> DataFrame:
    """Typed rows of the good lines; with ``strict`` any bad line fails the job."""
    classified = classify_lines(lines, layout)
    if strict:
        return typed_rows(fail_on_bad_lines(classified), layout, only_ok=False)
    return typed_rows(classified, layout)


def with_named_attributes(typed: DataFrame, layout: str) -> DataFrame:
    """Expand ``attrs`` into one named column per attribute (layout order)."""
    names = TRAINING_ATTRIBUTES if layout == TRAINING else SCORING_ATTRIBUTES
    keep = [c for c in typed.columns if c != "attrs"]
    return typed.select(*keep, *[F.col("attrs")[i].alias(n) for i, n in enumerate(names)])


def file_report(lines: DataFrame, layout: str) -> DataFrame:
    """Per landed file: lines, headers, good and bad data lines, line range.

    A hash aggregation with partial aggregation, so one file holding a large
    share of all lines is counted in many tasks and merged.
    """
    header = is_header()
    good = is_good_line(layout)
    return lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(header).alias("n_headers"),
        F.count_if(~header & good).alias("n_ok"),
        F.count_if(~header & ~good).alias("n_bad"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
        F.min("landed_at").alias("landed_at"),
    )
