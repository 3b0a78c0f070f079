"""Properties of the order load over generated export lines, odd ones included."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderlake.plans import orders
from orderlake.sources.lines import LINE_SCHEMA
from tests import brute
from tests.helpers import rows_of

IDS = st.sampled_from(["1200", "0012", "1201", "9", ""])
TEXT = st.sampled_from(["甲公司", "乙公司", " 甲公司", "", "集团名称", "云主机", "云存储"])


@st.composite
def order_line(draw):
    kind = draw(st.sampled_from(["current", "current", "legacy", "short", "blank", "bad"]))
    if kind == "short":
        return "x," + draw(TEXT)
    if kind == "blank":
        return ""
    if kind == "bad":
        return b"x,\xff\xfe," + draw(TEXT).encode("gbk")
    company, ptype, key = draw(TEXT), draw(TEXT), draw(IDS)
    if kind == "legacy":
        fields = ["p", "城", "m", company, "c", key, ptype, "prod", "pool", "2022-01-01"]
    else:
        fields = ["1", company, "c", "城", "p", "o", key, "s", ptype, "prod", "pool", "2022-01-01"]
    line = ",".join(fields)
    return line + "\r" if draw(st.booleans()) else line


FILES = st.lists(st.tuples(st.sampled_from(["orders/a", "orders/b", "orders/legacy/c", "orders/legacy/d"]),
                           st.lists(order_line(), min_size=1, max_size=6)),
                 min_size=1, max_size=4, unique_by=lambda f: f[0])


def _lines(spark, files, partitions):
    rows = []
    for i, (path, lines) in enumerate(files):
        for n, line in enumerate(lines, start=1):
            raw = line if isinstance(line, bytes) else line.encode("gbk")
            rows.append((path, n, bytearray(raw), dt.datetime(2022, 1, 1) + dt.timedelta(hours=i)))
    return spark.createDataFrame(rows, LINE_SCHEMA).repartition(partitions)


def _decode(raw: bytes) -> str:
    return (raw[:-1] if raw.endswith(b"\r") else raw).decode("gbk", errors="replace")


def _empty(spark):
    return spark.createDataFrame([], "row_key string, family string, qualifier string, value string, "
                                     "written_at timestamp_ntz")


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(files=FILES, partitions=st.integers(1, 5))
def test_load_properties(spark, files, partitions):
    lines = _lines(spark, files, partitions)
    cells = _empty(spark)
    loaded = orders.load_orders(lines, cells)
    got = rows_of(orders.order_family(loaded))
    keys = [r[0] for r in got.elements()]
    assert len(keys) == len(set(keys))
    # Idempotent: merging the same lines again changes nothing.
    assert rows_of(orders.order_family(orders.upsert_orders(loaded, orders.accepted_order_lines(lines)))) == got
    # Order-free: legacy then current gives the same table.
    legacy_first = orders.upsert_orders(orders.load_orders(lines, cells, (orders.ORDERS_LEGACY,)),
                                        orders.accepted_order_lines(lines, (orders.ORDERS_CURRENT,)))
    assert rows_of(orders.order_family(legacy_first)) == got
    # Equal to the one-line-at-a-time version.
    decoded = lines.toPandas()
    decoded["text"] = [_decode(bytes(b)) for b in decoded.line]
    expected = brute.load_all_orders(decoded, cells.toPandas())
    assert got == Counter((k, *v) for k, v in expected.items())
    # Every line is accepted, a header or a reject, exactly once.
    status = rows_of(orders.order_lines(lines), ["file_path", "line_no", "status"])
    assert sum(status.values()) == sum(len(f[1]) for f in files)
