import os
from collections import Counter

from pyspark.sql import functions as F

from orderlake.sources.lines import read_export_files, scan_tree
from tests.helpers import rows_of


def _write(root, rel, lines, newline=b"\n", trailing=True):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    body = newline.join(line.encode("gbk") if isinstance(line, str) else line for line in lines)
    with open(path, "wb") as fh:
        fh.write(body + (newline if trailing else b""))
    return path


def test_export_tree_round_trip(spark, scratch):
    root = os.path.join(scratch, "exports")
    _write(root, "orders/2022/a.csv", ["x,集团名称,x", "x,甲公司,x", "", "x,乙公司,x"])
    _write(root, "orders/legacy/b.txt", ["0002,南城", "0003,北城"], newline=b"\r\n")
    _write(root, "orders/c", [b"a,\xff,b", "tail"], trailing=False)
    _write(root, "orders/_hidden.csv", ["skipped"])
    lines = read_export_files(spark, root)
    got = rows_of(lines.select("file_path", "line_no", F.col("line").cast("string").alias("l")))
    # Lines and numbers exactly as in the files; the CRLF file loses its CR at
    # the line break, as a text reader does.
    expected = Counter({
        ("orders/2022/a.csv", 1, "x,集团名称,x"): 1, ("orders/2022/a.csv", 2, "x,甲公司,x"): 1,
        ("orders/2022/a.csv", 3, ""): 1, ("orders/2022/a.csv", 4, "x,乙公司,x"): 1,
        ("orders/legacy/b.txt", 1, "0002,南城"): 1, ("orders/legacy/b.txt", 2, "0003,北城"): 1,
        ("orders/c", 2, "tail"): 1,
    })
    decoded = rows_of(scan_tree(lines, "orders/", ()), ["file_path", "line_no", "text"])
    assert {k: v for k, v in decoded.items() if k[0] != "orders/c" or k[1] == 2} == expected
    assert decoded[("orders/c", 1, "a,�,b")] == 1
    assert rows_of(scan_tree(lines), ["file_path"]) == Counter({("orders/2022/a.csv",): 4, ("orders/c",): 2})
    assert lines.where(F.col("delivered_at").isNull()).count() == 0


def test_line_numbers_across_splits(spark, scratch):
    root = os.path.join(scratch, "big")
    n = 30000
    _write(root, "orders/big.csv", [f"{i},公司{i % 7},{'x' * (i % 50)}" for i in range(1, n + 1)])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        lines = read_export_files(spark, root)
        assert lines.rdd.getNumPartitions() > 4
        text = scan_tree(lines, "orders/", ())
        bad = text.where(F.split("text", ",").getItem(0).cast("int") != F.col("line_no")).count()
        assert bad == 0 and text.count() == n
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_names_with_spaces_and_chinese(spark, scratch):
    root = os.path.join(scratch, "导出 目录")
    _write(root, "orders/2022 年/订单 a+b%.csv", ["x,甲公司,x", "y,乙公司,y"])
    lines = read_export_files(spark, root)
    assert rows_of(lines, ["file_path", "line_no"]) == Counter(
        {("orders/2022 年/订单 a+b%.csv", 1): 1, ("orders/2022 年/订单 a+b%.csv", 2): 1})


def test_relative_root(spark, scratch):
    root = os.path.join(scratch, "rel")
    _write(root, "orders/a.csv", ["x,甲公司,x"])
    lines = read_export_files(spark, os.path.relpath(root))
    assert rows_of(lines, ["file_path", "line_no"]) == Counter({("orders/a.csv", 1): 1})
