
from orderlake.functions import (
    csv_field_count,
    decode_gbk,
    parse_export_date,
    replacement_count,
    row_key,
    split_fields,
    strip_white,
)


def test_decode_split_and_bad_bytes(spark):
    rows = [(bytearray(b"a,\xff,b"),), (bytearray("甲,,乙\r".encode("gbk")),), (bytearray(b""),),
            (bytearray(b"x\r\r"),)]
    df = spark.createDataFrame(rows, "line binary").select(decode_gbk("line").alias("t"))
    got = df.select("t", split_fields("t").alias("f"), replacement_count("t").alias("bad")).collect()
    assert got[0].f == ["a", "�", "b"] and got[0].bad == 1
    assert got[1].t == "甲,,乙" and got[1].f == ["甲", "", "乙"] and got[1].bad == 0
    assert got[2].f == [""]
    assert got[3].t == "x\r"


def test_csv_field_count(spark):
    texts = ['a,"b,c",d', "a,b", 'a,"b""c,d",e', 'a,"open,b', "", 'x"y,z']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.n for r in df.select(csv_field_count("t").alias("n")).collect()]
    assert got == [3, 2, 3, 2, 1, 2]


def test_row_key_round_trip(spark):
    df = spark.createDataFrame([("1200",), ("0012",), ("甲乙",)], "id string")
    got = df.select(row_key("id").alias("k"), row_key(row_key("id")).alias("back"), "id").collect()
    assert [r.k for r in got] == ["0021", "2100", "乙甲"]
    assert all(r.back == r.id for r in got)


def test_export_dates(spark):
    texts = ["2022-03-04", "2022/3/4", "2022/03/4", "20220304", "2022-02-30", " 2022-03-04", "", "2022-3-4",
             "２０２２0304"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_export_date("t").alias("d")).collect()]
    day = __import__("datetime").date(2022, 3, 4)
    assert got == [day, day, day, day, None, None, None, None, None]


def test_strip_white(spark):
    df = spark.createDataFrame([("　 甲公司 \t",), ("甲 公司",)], "t string")
    assert [r.s for r in df.select(strip_white("t").alias("s")).collect()] == ["甲公司", "甲 公司"]
