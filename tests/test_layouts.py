from orderlake import layouts as L


def test_layout_positions_fit_their_widths():
    for layout in (L.ORDERS_CURRENT, L.ORDERS_LEGACY, L.LEDGER_SUMMARY, L.LEDGER_DETAIL,
                   L.SURVEY_NARROW, L.SURVEY_FULL, L.COMPLAINT_NARROW, L.COMPLAINT_FULL,
                   L.SURVEY_WIDE, L.COMPLAINT_WIDE):
        positions = [p for _, p in layout.fields]
        assert len(set(positions)) == len(positions)
        assert max(positions) < layout.width
        assert len(set(layout.columns)) == len(layout.columns)


def test_order_layouts_bind_the_same_columns():
    assert L.ORDERS_CURRENT.columns == L.ORDER_COLUMNS
    assert set(L.ORDERS_LEGACY.columns) == set(L.ORDER_COLUMNS)
    assert [c for _, c in L.ORDER_QUALIFIERS] == list(L.ORDER_COLUMNS)


def test_ledger_detail_fields():
    positions = [p for p, _, _ in L.LEDGER_DETAIL_FIELDS]
    assert len(positions) == 58
    assert positions == sorted(positions)
    assert positions == list(range(0, 31)) + list(range(35, 59)) + [81, 82, 83]
    assert [c for _, c in L.DETAIL_QUALIFIERS] == list(L.LEDGER_DETAIL.columns)
    assert [c for _, c in L.SUMMARY_QUALIFIERS] == list(L.LEDGER_SUMMARY.columns)
    summary_positions = dict(L.LEDGER_SUMMARY.fields)
    detail_positions = dict(L.LEDGER_DETAIL.fields)
    assert all(detail_positions[c] == p for c, p in summary_positions.items())


def test_folder_rules_are_disjoint():
    assert L.ORDERS_LEGACY.prefixes[0].startswith(L.ORDERS_CURRENT.prefixes[0])
    assert L.ORDERS_LEGACY.prefixes == L.ORDERS_CURRENT.excludes
