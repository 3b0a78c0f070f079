"""One order ID that holds most of the lines, as a large customer's feed can."""

import datetime as dt
from collections import Counter

from orderlake.plans import orders, reports
from orderlake.sources.lines import LINE_SCHEMA
from tests.helpers import rows_of


def test_hot_order_id(spark):
    # Made-up feed: order 777 is delivered 3,000 times over three files, its
    # product type changing every 7th line; a few other orders are cold.
    rows = []
    expected_log = Counter()
    previous = None
    seq = 0
    for f in range(3):
        path = f"orders/hot{f}.csv"
        when = dt.datetime(2022, 1, 1) + dt.timedelta(days=f)
        for n in range(1, 1001):
            ptype = f"t{(f * 1000 + n) // 7}"
            line = f"{n},热公司,c,城,p,o,777,s,{ptype},prod,pool,2022-01-01"
            rows.append((path, n, bytearray(line.encode("gbk")), when))
            seq += 1
            if previous is not None and previous != ptype:
                expected_log[("777", seq, "product_type", previous, ptype)] += 1
            previous = ptype
        rows.append((path, 1001, bytearray(f"1,冷公司,c,城,p,o,{f},s,x,prod,pool,2022-01-01".encode("gbk")), when))
    lines = spark.createDataFrame(rows, LINE_SCHEMA).repartition(6)
    accepted = orders.accepted_order_lines(lines)
    for run_lines in (64, 1000, 100_000):
        got = rows_of(reports.order_change_log(accepted, run_lines), ["order_id", "seq", "field", "old_value",
                                                                       "new_value"])
        assert got == expected_log
    empty = spark.createDataFrame([], "row_key string, family string, qualifier string, value string, "
                                      "written_at timestamp_ntz")
    family = {r.row_key: r for r in orders.order_family(orders.load_orders(lines, empty)).collect()}
    assert family["777"].product_type == f"t{(2 * 1000 + 1000) // 7}"
    assert set(family) == {"777", "0", "1", "2"}
    dup = {r.order_id: r for r in reports.duplicate_order_deliveries(accepted).collect()}
    assert (dup["777"].deliveries, dup["777"].files, dup["777"].versions) == (3000, 3, len(
        {(f * 1000 + n) // 7 for f in range(3) for n in range(1, 1001)}))
