from vitrine.functions.text import parse_truncated_int


def test_only_decimal_text_is_a_number(spark):
    want = {"12": 12, " 123.7 ": 123, "-0.9": 0, "1e3": 1000, "9007199254740993": 9007199254740993, "12d": None, "0x1p3": None,
            "NaN": None, "Infinity": None, "": None, "1 2": None, "99999999999999999999": None}
    df = spark.createDataFrame([(t,) for t in want], "t string")
    assert {r["t"]: r["n"] for r in df.select("t", parse_truncated_int("t").alias("n")).collect()} == want
