from pyspark.sql import functions as F

from geosieve.functions import decimal_places, haversine_km, is_well_formed_device_id, truncate_decimals


def _values(spark, values, typ, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_decimal_places(spark):
    values = [40.123, 40.12, 40.0, 0.0001, -12.5, 1e-7, None, 44.1259983074682, 1e30]
    assert _values(spark, values, "double", decimal_places) == [3, 2, 0, 4, 1, 7, None, 13, 0]


def test_truncate_decimals_is_exact(spark):
    values = [0.0003, -12.34567, 40.12349999, 89.9999]
    got = _values(spark, values, "double", lambda c: truncate_decimals(c, 4))
    assert got == [3, -123456, 401234, 899999]


def test_device_id_shape(spark):
    values = [
        "0f1e2d3c-4b5a-4978-8695-a4b3c2d1e0f9",
        "0f1e2d3c4b5a49788695a4b3c2d1e0f9",
        "0F1E2D3C-4B5A-4978-8695-A4B3C2D1E0F9",
        "0f1e2d3c-4b5a-1978-8695-a4b3c2d1e0f9",
        "0f1e2d3c-4b5a-4978-8695-a4b3c2d1e0f9\n",
        " 0f1e2d3c-4b5a-4978-8695-a4b3c2d1e0f9",
        "00000000-0000-0000-0000-000000000000",
        None,
    ]
    assert _values(spark, values, "string", is_well_formed_device_id) == [True, True, True, False, False, False, False, None]


def test_haversine_never_nan(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 180.0), (10.0, 20.0, 10.0, 20.0), (None, 1.0, 2.0, 3.0)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert abs(got[0] - 20015.086796) < 1e-3
    assert got[1] == 0.0
    assert got[2] is None
