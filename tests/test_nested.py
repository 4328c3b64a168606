import json

import pandas as pd
from pyspark.sql import functions as F

from tributary.operators.cleanse import rename_columns
from tributary.operators.nested import flatten, unwrap

SCHEMA = "response array<struct<fixture struct<id bigint, date string, status struct<code string>>, league struct<id bigint>, goals struct<home bigint>, broadcast array<string>>>"


def test_unwrap_and_flatten_match_pandas(spark):
    records = [
        {"fixture": {"id": 1, "date": "2010-06-12", "status": {"code": "FT"}}, "league": {"id": 1}, "goals": {"home": 2}},
        {"fixture": {"id": 2, "date": None, "status": None}, "league": {"id": 1}, "goals": {"home": None},
         "broadcast": ["a", "b"]},
        {"fixture": {"id": 3, "date": "2010-06-11", "status": {"code": "NS"}}, "league": None, "goals": {"home": 0}},
    ]
    body = json.dumps({"get": "fixtures", "response": records})
    df = spark.createDataFrame([(body,)], "body string").select(F.from_json("body", SCHEMA).alias("b"))
    rows = unwrap(df.select(F.col("b.response").alias("response")), "response", record="r")
    flat = rename_columns(flatten(rows.select("index", "r"), sep=".", columns=["r"]))
    got = flat.orderBy("index").toPandas()
    expected = pd.json_normalize(records)
    expected.columns = ["r_" + c.replace(".", "_") for c in expected.columns]
    assert list(got["index"]) == [0, 1, 2]
    for col in ["r_fixture_id", "r_fixture_date", "r_fixture_status_code", "r_goals_home"]:
        left = [None if pd.isna(v) else v for v in got[col]]
        right = [None if pd.isna(v) else v for v in expected[col]]
        assert left == right, col
    assert got["r_league_id"].tolist()[:2] == [1, 1] and pd.isna(got["r_league_id"].tolist()[2])


def test_empty_and_missing_arrays_give_no_rows(spark):
    df = spark.createDataFrame([('{"response": []}',), ('{"errors": {"x": 1}}',)], "body string")
    parsed = df.select(F.from_json("body", SCHEMA).alias("b")).select(F.col("b.response").alias("response"))
    assert unwrap(parsed, "response").count() == 0
