"""Straightforward single-process versions of the load and rating rules.

They take line tables as pandas frames whose ``text`` column is already
decoded, and follow the rules one line at a time, so they are easy to check
by eye. Tests compare the Spark plans with them on the sample tables.
"""

from __future__ import annotations

import csv
from collections import defaultdict

import pandas as pd

CURRENT = dict(company=1, city=3, phone=4, order_id=6, product_type=8, product=9,
               resource_pool=10, order_date=11)
LEGACY = dict(company=3, city=1, phone=0, order_id=5, product_type=6, product=7,
              resource_pool=8, order_date=9)
ORDER_COLS = list(CURRENT)
ORDER_QUALIFIERS = dict(company="company", city="city", phone="phone", order_Id="order_id",
                        product_type="product_type", product="product", region="resource_pool",
                        date="order_date")


def layout_of(path: str):
    if path.startswith("orders/legacy/"):
        return "legacy", LEGACY, 10
    if path.startswith("orders/"):
        return "current", CURRENT, 12
    return None, None, None


def classify_orders(lines: pd.DataFrame) -> list[dict]:
    out = []
    for r in lines.itertuples():
        name, pos, width = layout_of(r.file_path)
        if name is None:
            continue
        fields = r.text.split(",")
        row = dict(file_path=r.file_path, line_no=r.line_no, delivered_at=r.delivered_at,
                   layout=name, text=r.text)
        if len(fields) < width:
            row["status"] = "short_row"
        else:
            row.update({c: fields[p] for c, p in pos.items()})
            if row["company"] == "集团名称":
                row["status"] = "header"
            elif row["order_id"] == "":
                row["status"] = "empty_key"
            else:
                row["status"] = "accepted"
        out.append(row)
    return out


def current_cells(cells: pd.DataFrame, family: str) -> dict[str, dict[str, str]]:
    best: dict[tuple, tuple] = {}
    for r in cells[cells.family == family].itertuples():
        k = (r.row_key, r.qualifier)
        if k not in best or r.written_at > best[k][0]:
            best[k] = (r.written_at, r.value)
    rows: dict[str, dict[str, str]] = defaultdict(dict)
    for (key, qualifier), (_, value) in best.items():
        rows[key][qualifier] = value
    return rows


def load_all_orders(lines: pd.DataFrame, cells: pd.DataFrame, layouts=("current", "legacy")) -> dict[str, tuple]:
    table = {}
    for key, cellmap in current_cells(cells, "order").items():
        table[key] = tuple(cellmap.get(q) for q in ORDER_QUALIFIERS)
    accepted = [r for r in classify_orders(lines) if r["status"] == "accepted" and r["layout"] in layouts]
    accepted.sort(key=lambda r: (r["delivered_at"], r["file_path"], r["line_no"]))
    for r in accepted:
        table[r["order_id"][::-1]] = tuple(r[c] for c in ORDER_COLS)
    return table


def order_info(orders: dict[str, tuple], cells: pd.DataFrame) -> dict[str, tuple]:
    info = {k: (v[0], v[7], v[4]) for k, v in orders.items()}
    for key in cells[cells.family.isin(["C1", "C2"])].row_key:
        info.setdefault(key, (None, None, None))
    return info


def parse_feedback(lines: pd.DataFrame, layouts: dict[str, list[int]]) -> list[tuple]:
    out = []
    for r in lines.sort_values(["file_path", "line_no"]).itertuples():
        positions = next((p for prefix, p in layouts.items() if r.file_path.startswith(prefix)), None)
        if positions is None or r.line_no == 1 or r.text == "":
            continue
        fields = next(csv.reader([r.text]))
        vals = [fields[p] if p < len(fields) and fields[p] != "" else None for p in positions]
        out.append((r.file_path, *vals))
    return out


def adjusted_ratings(orders: dict[str, tuple], surveys: list[tuple], complaints: list[tuple]) -> dict:
    counts: dict[tuple, int] = defaultdict(int)
    for v in orders.values():
        if v[0] is not None and v[4] is not None:
            counts[(v[0], v[4])] += 1
    penalty: dict[tuple, int] = defaultdict(int)
    for _, _, company, product in complaints:
        if company is not None and product is not None and product != "无":
            penalty[(company, product)] += 1
    score_sum: dict[str, int] = defaultdict(int)
    scores: dict[str, int] = defaultdict(int)
    for _, company, feeling, _ in surveys:
        if company is None or feeling is None:
            continue
        t = feeling.strip(" ")
        if t in ("1", "2", "3", "4", "5"):
            score_sum[company] += int(t)
            scores[company] += 1
    out = {}
    for (company, ptype), n in counts.items():
        p = penalty.get((company, ptype), 0)
        s, c = (score_sum[company], scores[company]) if company in scores else (3, 1)
        out[(company, ptype)] = (n, p, (n * s) / (5 * c * (1 + p)))
    return out
