"""Values followed by a line break of any kind are not what they seem."""

import pytest
from pyspark.sql import functions as F

from weblens.functions.text import STATUS_ARG_PATTERN
from weblens.functions.time import period_grain
from weblens.operators.ingest import _duration_token, _int_token
from weblens.sources.tables import with_log_time


@pytest.mark.parametrize("end", ["\n", "\u0085", " "])
def test_trailing_breaks_make_values_invalid(spark, end):
    rows = spark.createDataFrame([(f"2024-02-14{end}", f"15{end}")], "date string, token string")
    found = with_log_time(rows).select(
        "ts",
        period_grain(F.col("date")).alias("grain"),
        _int_token("token").alias("whole"),
        _duration_token("token").alias("duration"),
        F.col("token").rlike(STATUS_ARG_PATTERN).alias("status"),
    ).first()
    assert tuple(found) == (None, None, None, 0.0, False)
