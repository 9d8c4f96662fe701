"""Date column expressions used on ingest and in load summaries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Capitalised Spanish month names, January to December, as used in summary subjects.
SPANISH_MONTHS = ("Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio", "Julio", "Agosto",
                  "Septiembre", "Octubre", "Noviembre", "Diciembre")

# Year-month-day with or without zero padding of month and day.
DATE_PATTERN = "yyyy-M-d"
DATE_TEXT = "^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def parse_date(col: Column) -> Column:
    """Parse year-month-day text; empty text and null give null, other bad text fails."""
    text = F.when(col.rlike(DATE_TEXT) | (col == ""), col).otherwise(
        F.concat(F.lit("not a y-m-d date: "), col))
    return F.to_date(F.nullif(text, F.lit("")), DATE_PATTERN)


def try_parse_date(col: Column) -> Column:
    """Like ``parse_date`` but bad text (e.g. ``2023-02-30``) gives null instead of failing."""
    return F.try_to_date(F.when(col.rlike(DATE_TEXT), col), DATE_PATTERN)


def format_date(col: Column) -> Column:
    """ISO ``yyyy-MM-dd`` text."""
    return F.date_format(col, "yyyy-MM-dd")


def month_name_es(col: Column) -> Column:
    """Capitalised Spanish name of the date's month."""
    return F.element_at(F.array(*[F.lit(m) for m in SPANISH_MONTHS]), F.month(col))


def spanish_label(col: Column) -> Column:
    """``<day> de <Month> de <year>``, day unpadded, e.g. ``7 de Marzo de 2024``."""
    return F.format_string("%d de %s de %d", F.dayofmonth(col), month_name_es(col), F.year(col))


def report_subject(col: Column, prefix: str) -> Column:
    """``<prefix>: <day> de <Month> de <year>``."""
    return F.concat(F.lit(f"{prefix}: "), spanish_label(col))
