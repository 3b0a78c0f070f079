from collections import Counter

import duckdb
import pytest

from orderlake import jobs
from orderlake.functions import decode_gbk
from orderlake.layouts import LEDGER_DETAIL_FIELDS
from orderlake.plans import ledger
from orderlake.sources.store import CURRENT_CELLS_SQL
from tests.helpers import line_table, rows_of


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_scan_keyed_matches_sql(spark, request, which):
    data = request.getfixturevalue(which)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW store_cells AS SELECT * FROM '{data}/store_cells.parquet'")
    expected = Counter(tuple(r) for r in con.execute(CURRENT_CELLS_SQL).fetchall())
    assert rows_of(jobs.scan_keyed(spark, data)) == expected


def _ledger_line(sub_id: str, width: int, tag: str) -> str:
    fields = [f"f{i}_{tag}" for i in range(width)]
    fields[0] = sub_id
    return ",".join(fields)


def test_ledger_widths_and_families(spark):
    header = ",".join(h for _, _, h in LEDGER_DETAIL_FIELDS)
    lines = line_table(spark, {"ledger/s1.csv": [
        "订购ID" + ",x" * 83,
        _ledger_line("1200", 84, "a"),
        _ledger_line("1300", 45, "b"),
        _ledger_line("1400", 44, "c"),
        _ledger_line("", 84, "d"),
        _ledger_line("1200", 86, "e"),
    ], "ledger/s0.csv": [header]})
    summary = {r.subscription_id: r for r in ledger.ledger_summary(lines).collect()}
    assert set(summary) == {"订购ID", "1200", "1300", ""}
    detail = ledger.ledger_detail(lines)
    assert rows_of(detail, ["line_no"]) == Counter({(1,): 1, (2,): 1, (5,): 1, (6,): 1})
    empty = spark.createDataFrame([], "row_key string, family string, qualifier string, value string, "
                                      "written_at timestamp_ntz")
    loaded = {r.row_key: r for r in ledger.load_ledger(lines, empty, "C2").collect()}
    assert set(loaded) == {"0021"}
    assert loaded["0021"].upstream_order_status == "f57_e" and loaded["0021"].data_source == "f83_e"
    loaded = {r.row_key: r for r in ledger.load_ledger(lines, empty, "C1").collect()}
    assert set(loaded) == {"0021", "0031"}
    audit = {r.file_path: r for r in ledger.ledger_load_audit(lines).collect()}
    s1 = audit["ledger/s1.csv"]
    assert (s1.lines, s1.under_45, s1.header, s1.empty_key, s1.summary_only, s1.full) == (6, 1, 1, 1, 1, 2)


def _brute_ledger(spark, data, width, positions):
    df = spark.read.parquet(f"{data}/ledger_files.parquet").withColumn("text", decode_gbk("line"))
    best = {}
    for r in df.select("file_path", "line_no", "delivered_at", "text").collect():
        f = r.text.split(",")
        if len(f) < width or f[0] in ("订购ID", ""):
            continue
        version = (r.delivered_at, r.file_path, r.line_no)
        key = f[0][::-1]
        if key not in best or version > best[key][0]:
            best[key] = (version, tuple(f[p] for p in positions))
    return best


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_ledger_loads_match_brute_force(spark, request, which):
    data = request.getfixturevalue(which)
    cells = spark.read.parquet(f"{data}/store_cells.parquet")
    for family, layout in (("C1", ledger.LEDGER_SUMMARY), ("C2", ledger.LEDGER_DETAIL)):
        best = _brute_ledger(spark, data, layout.width, [p for _, p in layout.fields])
        got = ledger.family_columns(ledger.load_ledger(spark.read.parquet(f"{data}/ledger_files.parquet"),
                                                       cells, family), family)
        from_lines = {r.row_key: tuple(r)[1:] for r in got.collect() if r.row_key in best}
        assert from_lines == {k: v for k, (_, v) in best.items()}
        stored_keys = {r.row_key for r in cells.where(f"family = '{family}'").select("row_key").collect()}
        assert {r.row_key for r in got.collect()} == stored_keys | set(best)
