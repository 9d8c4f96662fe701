"""Status classification and the Spanish summary text."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelflow.functions.dates import (format_date, month_name_es, parse_date, report_subject,
                                       spanish_label)

D = dt.date


@pytest.mark.parametrize("day,tail", [
    (D(2024, 3, 7), "7 de Marzo de 2024"), (D(2024, 9, 30), "30 de Septiembre de 2024"),
    (D(2025, 1, 1), "1 de Enero de 2025")])
def test_subject_ends_with_spanish_date(spark, day, tail):
    row = spark.range(1).select(report_subject(F.lit(day), "Carga").alias("s")).first()
    assert row.s == f"Carga: {tail}"


def test_all_twelve_months(spark):
    months = [r.m for r in spark.createDataFrame([(D(2024, m, 1),) for m in range(1, 13)], "d date")
              .select(month_name_es(F.col("d")).alias("m")).collect()]
    assert months == ["Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio", "Julio", "Agosto",
                      "Septiembre", "Octubre", "Noviembre", "Diciembre"]


def test_date_text_round_trip(spark):
    df = spark.createDataFrame([("2024-3-7",), ("2024-03-07",), ("",), (None,)], "t string")
    out = df.select(format_date(parse_date(F.col("t"))).alias("iso")).collect()
    assert [r.iso for r in out] == ["2024-03-07", "2024-03-07", None, None]
    assert spark.range(1).select(spanish_label(F.lit(D(2024, 3, 7)))).first()[0] == \
        "7 de Marzo de 2024"
