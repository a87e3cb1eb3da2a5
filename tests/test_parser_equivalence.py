"""The two-tier parser agrees with the whole-line pattern on every line."""

import random

import pytest
from pyspark.sql import functions as F

from quarry.functions import logline as L


def disagreements(df):
    a = L.with_request(df.select("line"), "line", "a")
    both = L.with_request_regex(a, "line", "b")
    return both.where(~F.col("a").eqNullSafe(F.col("b"))).select("line").collect()


@pytest.mark.parametrize("scale", ["odd", "sf001"])
def test_same_result_on_the_tables(spark, scale, request):
    folder = request.getfixturevalue(scale)
    assert disagreements(spark.read.parquet(f"{folder}/access_lines.parquet")) == []


def test_same_result_on_made_up_lines(spark):
    # Made-up lines mixing the parser's delimiters in awkward places.
    rnd = random.Random(11)
    tokens = ["GET", "POST", "HEAD", "get", " ", "  ", '] "', "]", '"', "[", "-", "200", "2000", "404", "5",
              "12abc", "/a", '/a?x=] "y', "HTTP/1.1", 'HTTP/1.1"', "\t", "x", " - - [", '" ', "\n", "é", "a\u0000b"]
    lines = []
    for _ in range(20000):
        body = "".join(rnd.choice(tokens) for _ in range(rnd.randint(0, 14)))
        shape = rnd.random()
        if shape < 0.5:
            body = (
                f'{rnd.choice(["h", "10.0.0.1", "a]b", " h"])} - - [{body}] '
                f'"{rnd.choice(["GET", "POST", "HEAD"])} {rnd.choice(["/a", "/b] " + chr(34) + "c", "/q?x=1"])} '
                f'{rnd.choice(["HTTP/1.1", "P", "x" + chr(34) + "y"])}" {rnd.choice(["200", "404", "2000", "20"])} '
                f'{rnd.choice(["5", "-", "12abc", "-5", ""])}{body[:5]}'
            )
        elif shape < 0.7:
            body = f'h - - [{body}] "GET /a HTTP/1.1" 200 1 "ref] "GET /b HTTP/1.1" 404 - x'
        lines.append((body,))
    assert disagreements(spark.createDataFrame(lines, "line string")) == []
