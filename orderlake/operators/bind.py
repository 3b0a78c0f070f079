"""Bind positional fields to named columns by layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.layouts import Layout
from orderlake.sources.lines import path_in


def _path_rule(layout: Layout) -> Column:
    return path_in(layout)


def bind_by_path(split: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Bind each line with the layout of its folder, in one pass over the lines.

    ``split`` needs ``file_path`` and ``fields``. Adds ``layout`` (the first
    layout whose folder holds the file), ``n_fields``, ``_wide_enough``
    (whether the line has the layout's width) and one column per bound field.
    ``get`` gives NULL beyond the end of a short line instead of failing.
    Lines under no layout's folder get a NULL layout.
    """
    rules = [(layout, _path_rule(layout)) for layout in layouts]

    def pick(values: dict[str, Column]) -> Column:
        out = F.lit(None)
        for layout, rule in reversed(rules):
            out = F.when(rule, values[layout.name]).otherwise(out)
        return out

    def pick_field(values: dict[str, Column]) -> Column:
        # With one layout, lines outside its folder get no layout and can
        # never be wide enough, so their fields need no guard.
        return values[layouts[0].name] if len(layouts) == 1 else pick(values)

    bound = split.withColumn("layout", pick({l.name: F.lit(l.name) for l in layouts}).cast("string"))
    bound = bound.withColumn("n_fields", F.size("fields"))
    bound = bound.withColumn(
        "_wide_enough",
        F.col("n_fields") >= pick({l.name: F.lit(l.width) for l in layouts}),
    )
    columns: list[str] = []
    for layout in layouts:
        columns.extend(c for c in layout.columns if c not in columns)
    for name in columns:
        values = {}
        for layout in layouts:
            pos = dict(layout.fields).get(name)
            values[layout.name] = (F.get(F.col("fields"), pos) if pos is not None
                                   else F.lit(None).cast("string"))
        bound = bound.withColumn(name, pick_field(values).cast("string"))
    return bound
