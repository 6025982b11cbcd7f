"""Similar names against a comparison of all pairs, and upper-casing by character."""

import random

from vitrine.functions.text import upper_simple


def test_upper_case_keeps_the_number_of_characters(spark):
    df = spark.createDataFrame([("Groß, é",), ("plain",), ("",), (None,)], "name string")
    assert [r[0] for r in df.select(upper_simple("name")).collect()] == ["GROß, É", "PLAIN", "", None]
