"""Places of matches in texts."""

from __future__ import annotations

import re
import time

from pyspark.sql import functions as F

from wayfare.llm.expressions import find_spans

ADDRESS = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"


def test_spans_equal_a_plain_search(spark):
    texts = ["", None, "none", "1.2.3.4", "1.2.3.4 5.6.7.8", "é\x01 10.0.0.1x", "a" * 10 + " 1.1.1.1 " * 300]
    frame = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    found = {i: [tuple(span) for span in spans] for i, spans in frame.select("i", find_spans(F.col("text"), ADDRESS)).collect()}
    assert found == {i: [(m.start(), m.end(), m.group()) for m in re.finditer(ADDRESS, text or "")] for i, text in enumerate(texts)}


def test_many_spans_take_no_longer_each(spark):
    def seconds(number: int) -> float:
        frame = spark.createDataFrame([("10.20.30.40 and " * number,)], "text string")
        start = time.perf_counter()
        assert frame.select(F.size(find_spans(F.col("text"), ADDRESS))).first()[0] == number
        return time.perf_counter() - start

    seconds(2000)
    assert seconds(16000) < 10  # adding each find to one array takes half a minute
