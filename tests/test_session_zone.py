"""Results do not depend on the session time zone of the caller."""

import pytest

from shoplens.plans.reference_sql import REFERENCE_SQL
from tests.compare import diff, duck, duck_rows, spark_rows
from tests.registry import QUERIES


@pytest.mark.parametrize("name", ["first_launch", "late_arrivals", "topic_health", "cdc_row_images",
                                  "realtime_hours", "coupon_alerts"])
def test_other_session_zone(spark, data_root, name):
    data = f"{data_root}/sf0.001"
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = QUERIES[name](spark, data)
        got = spark_rows(df)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    want = duck_rows(duck(data), REFERENCE_SQL[name], df.columns)
    assert got == want, diff(got, want)
