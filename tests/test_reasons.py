"""Reason variants fold to one code."""

from pyspark.sql import functions as F

from marginflow.plans.reasons import reason_code, reason_text


def test_reason_codes_fold_case_blanks_and_separators(spark):
    df = spark.createDataFrame(
        [("changed mind",), ("Changed_Mind ",), (" damaged ",), ("Quality_Issue ",), ("NOT_AS_EXPECTED",), (None,)],
        "r string",
    )
    got = [r[0] for r in df.select(reason_code(F.col("r"))).collect()]
    assert got == ["changed_mind", "changed_mind", "damaged", "quality_issue", "not_as_expected", None]


def test_reason_text_keeps_words(spark):
    df = spark.createDataFrame([("  Price went up ",), ("PRICE  WENT UP",)], "r string")
    assert {r[0] for r in df.select(reason_text(F.col("r"))).collect()} == {"price went up"}
