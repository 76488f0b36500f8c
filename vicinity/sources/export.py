"""Company export lines: quote-aware fields, dense line ids, validation and typed company rows.

An export line is one company in a 38-field CSV layout. :class:`LineLayout` says
which fields are read; other files, features or labels need only another layout.
Extra trailing fields are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import csv_split, is_blank, parse_amount, parse_number
from ..operators.ordering import dense_positions


@dataclass(frozen=True)
class LineLayout:
    """Which 0-based fields of a line hold the name, the features and the label.

    The features are one formatted amount (by default the total raised) and then plain
    numbers (rounds, seed, venture, round A, round B). The label is the status. A line
    needs ``least_fields`` fields, and the header line has ``header`` in field 0.
    """

    name: int = 1
    amount: int = 5
    numbers: tuple[int, ...] = (11, 18, 19, 32, 33)
    label: int = 6
    least_fields: int = 34
    header: str = "slug"


COMPANIES = LineLayout()


def _field(fields: Column, pos: int) -> Column:
    return F.get(fields, pos)


def split_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``fields`` (the unquoted CSV fields of the line) and ``n_fields``.

    The split is produced by a one-row generator. The optimizer cannot push a
    filter on the fields below a generator, so a later filter never copies the
    regex split into its condition: each line is split exactly once.
    """
    one = F.array(F.struct(csv_split(line_col).alias("fields")))
    return lines.select("*", F.inline(one)).withColumn("n_fields", F.size("fields").cast("int"))


def classify_lines(lines: DataFrame, line_col: str = "line", layout: LineLayout = COMPANIES) -> DataFrame:
    """Split lines and tag each with ``kind`` and its parsed values.

    kind is 'blank' (empty after trimming), 'header', 'short' (too few fields),
    'bad_amount' (the amount is unreadable), 'bad_number' (one of the plain numbers
    is) or 'company', checked in that order. Company rows also get ``name``,
    ``features`` (the amount, then the numbers, as doubles) and ``label``, from the
    fields that ``layout`` names.
    """
    df = split_lines(lines, line_col)
    fields = F.col("fields")
    amount = parse_amount(_field(fields, layout.amount))
    numbers = [parse_number(_field(fields, p)) for p in layout.numbers]
    any_bad = F.lit(False)
    for n in numbers:
        any_bad = any_bad | n.isNull()
    kind = (
        F.when(is_blank(line_col), F.lit("blank"))
        .when(_field(fields, 0) == F.lit(layout.header), F.lit("header"))
        .when(F.col("n_fields") < layout.least_fields, F.lit("short"))
        .when(amount.isNull(), F.lit("bad_amount"))
        .when(any_bad, F.lit("bad_number"))
        .otherwise(F.lit("company"))
    )
    return (
        df.withColumn("kind", kind)
        .withColumn("name", _field(fields, layout.name))
        .withColumn("label", _field(fields, layout.label))
        .withColumn("features", F.array(amount, *numbers))
    )


#: Up to so many files, their offsets are broadcast and the lines stay where they are.
BROADCAST_FILES = 1_000_000


def export_line_ids(lines: DataFrame, file_col: str = "file_name", line_no_col: str = "line_no") -> DataFrame:
    """Add ``id`` = the line's 0-based position among all lines ordered by file name, then line number.

    When every file numbers its lines 0..n-1 without gaps (checked with one small
    aggregate per file), the id is the file's offset plus the line number: the
    lines themselves are never shuffled, and only the per-file counts (one row per
    file) are ordered. Otherwise the lines are range-sorted and numbered with
    :func:`dense_positions`.
    """
    per_file = lines.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("_n"), F.min(line_no_col).alias("_lo"), F.max(line_no_col).alias("_hi")
    )
    gap = (F.col("_lo") != 0) | (F.col("_hi") != F.col("_n") - 1)
    files = per_file.agg(F.count(F.lit(1)).alias("n"), F.count_if(gap).alias("gaps")).first()
    if files["gaps"]:
        return dense_positions(lines, [file_col, line_no_col], name="id")
    before = Window.orderBy(file_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select(file_col, F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("long").alias("_off"))
    if files["n"] <= BROADCAST_FILES:
        offsets = F.broadcast(offsets)
    return lines.join(offsets, on=file_col, how="inner").withColumn(
        "id", (F.col("_off") + F.col(line_no_col)).cast("long")
    ).drop("_off")


def company_rows(classified: DataFrame, place: Sequence[str] = ()) -> DataFrame:
    """Typed company table: id, the ``place`` columns, name, features array<double>, label ('' stays '')."""
    return classified.where(F.col("kind") == "company").select("id", *place, "name", "features", "label")


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """Lines that are neither blank, header nor company rows, with their reason."""
    return classified.where(F.col("kind").isin("short", "bad_amount", "bad_number")).select(
        "id", "file_name", "line_no", "n_fields", F.col("kind").alias("reason")
    )
