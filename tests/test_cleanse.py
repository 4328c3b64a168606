import pytest
from pyspark.sql import Row

from tributary.operators.cleanse import (
    apply_mapping, drop_null_fields, drop_null_rows, rename_columns, resolve_choice,
)


def test_rename_replaces_dots_and_reports_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`a.b` int, c int")
    assert rename_columns(df).columns == ["a_b", "c"]
    clash = spark.createDataFrame([(1, 2)], "`a.b` int, a_b int")
    with pytest.raises(ValueError, match="a.b.*a_b"):
        rename_columns(clash)


def test_apply_mapping_matches_case_insensitively_and_types_strictly(spark):
    df = spark.createDataFrame([(" 7 ", "7.5", "x", "extra")], "VendorID string, fare string, flag string, junk string")
    out = apply_mapping(df, [("vendorid", "long", "vendorid", "bigint"),
                             ("fare", "double", "fare_amount", "double"),
                             ("fare", "double", "fare_long", "bigint"),
                             ("flag", "string", "flag", "string"),
                             ("missing", "string", "missing", "double")])
    assert out.columns == ["vendorid", "fare_amount", "fare_long", "flag", "missing"]
    assert out.collect() == [Row(vendorid=7, fare_amount=7.5, fare_long=None, flag="x", missing=None)]
    assert dict(out.dtypes)["missing"] == "double"


def test_resolve_choice_text_widens_numbers(spark):
    df = spark.createDataFrame([("7",), ("7.5",), (" n/a ",), (None,)], "fare string")
    out = resolve_choice(df, ["fare"])
    assert out.schema.simpleString() == "struct<fare:struct<double:double,string:string>>"
    assert [r.fare for r in out.collect()] == [
        Row(double=7.0, string=None), Row(double=7.5, string=None), Row(double=None, string="n/a"), None]


def test_resolve_choice_single_type_becomes_plain(spark):
    df = spark.createDataFrame([("1",), ("2",)], "n string")
    assert resolve_choice(df, ["n"]).dtypes == [("n", "bigint")]


def test_resolve_choice_json_types(spark):
    # JSON values of several types, as an API may send them.
    df = spark.createDataFrame([('{"x": 1}',), ('{"x": 1.5}',), ('{"x": "1"}',), ('{"x": null}',), ("{}",)],
                               "j string")
    v = df.selectExpr("from_json(j, 'x variant').x AS x")
    out = resolve_choice(v, ["x"])
    assert out.schema.simpleString() == "struct<x:struct<long:bigint,double:double,string:string>>"
    assert [r.x for r in out.collect()] == [
        Row(long=1, double=None, string=None), Row(long=None, double=1.5, string=None),
        Row(long=None, double=None, string="1"), None, None]


def test_drop_null_fields_all_and_any(spark):
    df = spark.createDataFrame([(1, None, None), (2, "x", None), (None, None, None)], "a int, b string, c string")
    assert drop_null_fields(df).columns == ["a", "b"]
    assert drop_null_fields(df, keep=["c"]).columns == ["a", "b", "c"]
    first_two = df.limit(2)
    assert drop_null_fields(spark.createDataFrame(first_two.collect(), df.schema), how="any").columns == ["a"]


def test_drop_null_fields_in_structs_and_empty_input(spark):
    df = spark.createDataFrame([((1, None),)], "s struct<x:int, y:string>")
    assert drop_null_fields(df).schema.simpleString() == "struct<s:struct<x:int>>"
    empty = spark.createDataFrame([], "a int, b string")
    assert drop_null_fields(empty).columns == ["a", "b"]


def test_drop_null_rows(spark):
    df = spark.createDataFrame([(1, None, None), (2, "x", None), (None, None, None)], "a int, b string, c string")
    assert drop_null_rows(df).count() == 2
    assert drop_null_rows(df, ["b", "c"]).collect() == [Row(a=2, b="x", c=None)]
