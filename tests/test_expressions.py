"""Column expressions on small hand-built rows, odd ones included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rillet.functions.events import parse_json_events
from rillet.functions.logs import check_log_lines, first_piece_time
from rillet.functions.records import parse_person, parse_persons, tuple_line
from rillet.functions.text import tokens, upper_full, utf8_text


def one_col(spark, values, name="v", kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {kind}")


def test_space_tokens_keep_inner_and_leading_drop_trailing(spark):
    rows = one_col(spark, ["a  b ", " a", "", " ", "x\ty z\r", "  "]).select(
        tokens("v", "space").alias("t")
    ).collect()
    assert [r.t for r in rows] == [["a", "", "b"], ["", "a"], [""], [], ["x\ty", "z\r"], []]


def test_whitespace_and_nonword_tokens(spark):
    df = one_col(spark, ["a\t\tb\n", "maßel", "..a..b..", "%%", "hello spark hello"])
    ws = [r.t for r in df.select(tokens("v", "whitespace").alias("t")).collect()]
    nw = [r.t for r in df.select(tokens("v", "nonword").alias("t")).collect()]
    assert ws[0] == ["a", "", "b"]
    assert nw[1] == ["ma", "el"]
    assert nw[2] == ["", "a", "b"]
    assert nw[3] == []
    assert nw[4] == ["hello", "spark", "hello"]


def test_upper_is_full_unicode(spark):
    rows = one_col(spark, ["straße", "éa 张三", None]).select(upper_full("v").alias("u")).collect()
    assert [r.u for r in rows] == ["STRASSE", "ÉA 张三", None]


def test_person_lines(spark):
    lines = ["ada,28", "bo,31,extra", "cy", "di,old", "ed, 28", "fay,28.0", "gus,+7",
             "hal,-3", "ivy,99999999999", "jo,28,,", ",28", "", "张三,30", " Pad ,40"]
    got = [r.p for r in one_col(spark, lines).select(parse_person("v").alias("p")).collect()]
    want = [("ada", 28), ("bo", 31), None, None, None, None, ("gus", 7), ("hal", -3), None,
            ("jo", 28), ("", 28), None, ("张三", 30), (" Pad ", 40)]
    assert [tuple(p) if p is not None else None for p in got] == want
    staged = parse_persons(one_col(spark, lines).withColumn("i", F.monotonically_increasing_id()), "v")
    assert [(r.name, r.age) if r.ok else None for r in staged.orderBy("i").collect()] == want


def test_tuple_line(spark):
    df = spark.createDataFrame([(0, 1, 376618), (None, 2, 5), (-1, None, -7)], "a int, b int, c int")
    assert [r.l for r in df.select(tuple_line("a", "b", "c").alias("l")).collect()] == [
        "(0,1,376618)", "(null,2,5)", "(-1,null,-7)"]


def test_json_events(spark):
    payloads = [
        '{"name":"dev-1","time":1000}',
        ' { "time" : "2000", "name" : "dev-2", "x": [1] } ',
        '{"name":"dev-3","time":3000.0}',
        '{"name":"dev-4","time":12.5}',
        '{"name":5,"time":1}',
        '{"name":null,"time":1}',
        '{"time":1}',
        '{"name":"dev-8","time":"12a"}',
        '{"name":"dev-9","time":',
        '',
        '[1,2]',
        '{"name":"dev-12","time":1,"x":1,"x":2}',
        '{"name":"first","time":1,"name":"last","time":2}',
    ]
    parsed = parse_json_events(one_col(spark, payloads, "p").withColumn("i", F.monotonically_increasing_id()), "p")
    got = parsed.orderBy("i").collect()
    assert [(r.name, r.time_ms) if r.valid else None for r in got] == [
        ("dev-1", 1000), ("dev-2", 2000), ("dev-3", 3000), None, None, None, None, None,
        None, None, None, ("dev-12", 1), ("last", 2)]
    assert got[0].event_time == dt.datetime(1970, 1, 1, 0, 0, 1)


def test_json_is_parsed_once(spark):
    lines = one_col(spark, [GOOD])
    for df in (check_log_lines(lines, "v"), parse_json_events(lines, "v")):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("parseJson(") + plan.count("parse_json(") == 1


GOOD = '2026-03-02 07:05:09.325,node-01,1,t,m,c,f,{"level":"INFO","p":1,"q":2,"r":3}'


def test_log_checks(spark):
    lines = [
        GOOD,
        "2026-3-2 7:5:9.5,node-01,1,t,m,c,f,{\"p\":1,\"q\":2,\"r\":3,\"level\":\"Error\"}",
        "   ",
        "2026-03-02 07:05:09.325,too,short",
        "2026-02-30 07:05:09.325,node-01,1,t,m,c,f,{\"level\":\"INFO\",\"p\":1,\"q\":2,\"r\":3}",
        "2026-03-02T07:05:09.325Z,node-01,1,t,m,c,f,{\"level\":\"INFO\",\"p\":1,\"q\":2,\"r\":3}",
        "2026-03-02 07:05:09.325,node-01,1,t,m,c,f,{\"level\":null,\"p\":1,\"q\":2,\"r\":3}",
        "2026-03-02 07:05:09.325,node-01,1,t,m,c,f,{\"level\":\"INFO\",\"p\":1,\"q\":2,\"r\":3},",
        "2026-03-02 07:05:09.325,node-01,1,t,m,c,f,{\"level\":\"INFO\",\"p\":1,\"q\":2,",
        "2026-03-02 07:05:09.325,node-01,1,t,m,c,f,{\"level\":\"INFO\",\"p\":1,\"q\":2,\"r\":",
        "2026-03-02 07:05:09.325,node-01,1,t,m,c,f,{\"level\":\"INFO\",\"p\":1,\"p\":2,\"r\":3}",
    ]
    got = check_log_lines(one_col(spark, lines).withColumn("i", F.monotonically_increasing_id()), "v")
    got = got.orderBy("i").collect()
    assert [r.reason for r in got] == [None, None, "blank", "arity", "time", "time", "level",
                                         None, "arity", "level", None]
    assert got[0].event_time == dt.datetime(2026, 3, 2, 7, 5, 9, 325000)
    assert got[1].event_time == dt.datetime(2026, 3, 2, 7, 5, 9, 5000)
    assert got[1].level == "Error" and got[0].host == "node-01"


def test_first_piece_time_without_comma(spark):
    rows = one_col(spark, ["2026-03-02 07:05:09.325", "07:05:09.325", "2026-13-01 00:00:00.0"])
    got = [r.t for r in rows.select(first_piece_time("v").alias("t")).collect()]
    assert got == [dt.datetime(2026, 3, 2, 7, 5, 9, 325000), None, None]


def test_utf8_text_replaces_bad_bytes(spark):
    df = spark.createDataFrame([(b"ok",), (b"a\xffb\xe2\x82",), (None,)], "b binary")
    got = [r.t for r in df.select(utf8_text("b").alias("t")).collect()]
    assert got == ["ok", b"a\xffb\xe2\x82".decode("utf-8", "replace"), None]
