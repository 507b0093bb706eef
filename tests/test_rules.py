"""Edge cases of the load, one hand-built case per rule.

All rows are made up for the tests.  Holidays are Saturday 2022-01-01 and
Thursday 2022-01-06.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from promiselens.config import PO_RESERVATION, PromiseConfig
from promiselens.operators import attribution, collateral, orders, reports, supply
from promiselens.plans.promise import PromisePlan
from tests import builders

D, TS = dt.date, dt.datetime
HOLIDAYS = [{"holiday": D(2022, 1, 1)}, {"holiday": D(2022, 1, 6)}]
CFG = PromiseConfig(as_of=TS(2022, 1, 12, 12, 0), window_months=24)


def plan(spark, line_rows, cfg=CFG, **tables):
    tables.setdefault("holidays", HOLIDAYS)
    return PromisePlan(builders.inputs(spark, line_rows, **tables), cfg)


def web_order(order_no, lines, order_date=D(2022, 1, 3), snap=D(2022, 1, 3)):
    """Snapshots of one web order: header, its lines, and their allocations."""
    orders_ = [{"order_id": order_no, "order_ref": f"001-380-{order_no}", "business_unit": "001",
                "snapshot_date": snap}]
    items, allocs = [], []
    for item_id, line_ref, sku, created, reservations in lines:
        items.append({"order_id": order_no, "item_id": item_id, "line_ref": line_ref, "sku": sku,
                      "created_at": created, "snapshot_date": snap})
        for rid, at in reservations:
            allocs.append({"order_id": str(order_no), "item_id": str(item_id), "reservation_id": rid,
                           "reserved_at": at, "snapshot_date": snap})
    return {"orders": orders_, "items": items, "allocations": allocs}


# ---------------------------------------------------------------- first reservation

def test_first_reservation_keeps_ties_and_null_first(spark):
    t = TS(2022, 1, 4, 14, 0)
    snaps = web_order(55, [
        (1, "1", "100", TS(2022, 1, 3, 9), [("R1", t), ("R2", t), ("R3", t + dt.timedelta(hours=1))]),
        (2, "2.0", "0200", TS(2022, 1, 3, 9), [("R4", None), ("R5", t)]),
    ])
    # The same snapshots again on a later day change nothing.
    later = web_order(55, [(1, "1", "100", TS(2022, 1, 3, 9), [("R1", t)])], snap=D(2022, 1, 5))
    tables = {k: snaps[k] + later[k] for k in snaps}
    rows = plan(spark, [], **tables).first_reservation.collect()
    got = sorted((r.line_no, r.article, r.reservation_id) for r in rows)
    assert got == [(1, 100, "R1"), (1, 100, "R2"), (2, 200, "R4")]


def test_out_of_scope_orders_are_dropped(spark):
    t = TS(2022, 1, 4, 14, 0)
    tables = {"orders": [], "items": [], "allocations": []}
    for n, ref, bu in [(1, "001-380-SIMU1", "001"), (2, "001-380-LS1", "001"), (3, "001-OC--1", "001"),
                       (4, "001-012-1", "001"), (5, "001-380-5", "002")]:
        tables["orders"].append({"order_id": n, "order_ref": ref, "business_unit": bu,
                                 "snapshot_date": D(2022, 1, 3)})
        tables["items"].append({"order_id": n, "item_id": n, "line_ref": "1", "sku": "1",
                                "created_at": t, "snapshot_date": D(2022, 1, 3)})
        tables["allocations"].append({"order_id": str(n), "item_id": str(n), "reservation_id": "R",
                                      "reserved_at": t, "snapshot_date": D(2022, 1, 3)})
    assert plan(spark, [], **tables).first_reservation.count() == 0


# ---------------------------------------------------------------- reservation lag and codes

@pytest.mark.parametrize("reserved,expected", [
    (TS(2022, 1, 3, 6, 30), -1),
    (TS(2022, 1, 10, 6, 59), 3),
    (TS(2022, 1, 10, 7, 0), 4),
    (None, 6),
])
def test_reservation_lag(spark, reserved, expected):
    allocs = [] if reserved is None else [("R1", reserved)]
    tables = web_order(9, [(1, "1", "100", TS(2022, 1, 3, 9), allocs)])
    line = {"order_no": 9, "order_date": D(2022, 1, 3), "line_no": 1, "article": 100}
    p = plan(spark, [line], **tables)
    rows = supply.reservation_lag(p.enriched, p.calendar, p.cfg).collect()
    assert [r.reservation_lag for r in rows] == [expected]


def test_delay_codes(spark):
    df = spark.createDataFrame([(1, 5), (1, 6), (2, 3), (2, 4), (None, 4), (0, 99)],
                               "weekly bigint, lag bigint")
    got = [r[0] for r in df.select(supply.po_delay_code(CFG, F.col("lag"), F.col("weekly"))).collect()]
    assert got == [0, 1, 0, 2, 3, 0]


def test_cadence_only_for_late_lines(spark):
    cadence = [{"store_no": 380, "supplier": 7, "flow": "CC", "hour_mon": 8, "hour_tue": 8,
                "hour_wed": 8, "hour_thu": 8, "hour_fri": 8}]
    lines = [{"line_no": 1, "late_active": 0, "order_date": D(2021, 12, 27)},
             {"line_no": 2, "late_active": 1, "order_date": D(2021, 12, 27), "container_uid": "U2"}]
    p = plan(spark, lines, cadence=cadence)
    rows = {r.container_uid: r for r in p.po_rows.collect()}
    # Never reserved: lag runs to as_of; the line that is not late gets no cadence.
    assert rows["U1"].po_delay_cause == 3 and rows["U2"].po_delay_cause == 2


def test_delivery_cadence_counts(spark):
    cad = builders.table(spark, "supplier_cadence", [
        {"store_no": 380, "supplier": 1, "flow": "CC", "hour_mon": 8, "hour_tue": 0, "hour_wed": None,
         "hour_thu": 9, "hour_fri": 0},
        {"store_no": 380, "supplier": 1, "flow": "cc", "hour_mon": 8}])
    assert [r.weekly_deliveries for r in supply.delivery_cadence(cad).collect()] == [2]


# ---------------------------------------------------------------- siblings and collateral

def _culprit(**kw):
    base = {"line_no": 1, "article": 100, "container_uid": "U1", "container_no": "C1",
            "reservation_type": PO_RESERVATION, "late_active": 1, "warehouse_category": "Autres"}
    return {**base, **kw}


def _victim(**kw):
    base = {"line_no": 2, "article": 200, "container_uid": "U2", "container_no": "C2",
            "reservation_type": "OH (on hand)", "dispatch_late": 1}
    return {**base, **kw}


@pytest.mark.parametrize("c_day,v_day,paired", [
    (None, None, True), (D(2022, 1, 4), None, False), (D(2022, 1, 4), D(2022, 1, 4), True)])
def test_sibling_pairs_dispatch_day(spark, c_day, v_day, paired):
    rows = [_culprit(dispatch_date=c_day), _victim(dispatch_date=v_day)]
    assert (collateral.sibling_pairs(builders.lines(spark, rows)).count() == 1) == paired


def test_victim_needs_a_reservation_type(spark):
    rows = [_culprit(), _victim(reservation_type=None)]
    assert collateral.sibling_pairs(builders.lines(spark, rows)).count() == 0


def test_same_line_number_never_pairs(spark):
    rows = [_culprit(), _victim(line_no=1)]
    assert collateral.sibling_pairs(builders.lines(spark, rows)).count() == 0


def test_culprit_outside_window_still_flags_victim(spark):
    cfg = PromiseConfig(as_of=TS(2022, 3, 31, 12), window_months=1)
    rows = [_culprit(promised_date=D(2022, 1, 10)), _victim(promised_date=D(2022, 3, 15))]
    labelled = plan(spark, rows, cfg=cfg).labelled.collect()
    assert [(r.line_no, r.collateral_stockout, r.responsibility) for r in labelled] == [
        (2, 1, "SUPPLY_COLLATERAL")]


def test_flag_spreads_to_the_parcel_including_culprit(spark):
    rows = [_culprit(article=200, container_no="C2"), _victim()]
    attached = {r.line_no: r for r in plan(spark, rows).attached.collect()}
    assert attached[1].collateral_stockout == 1 and attached[2].collateral_stockout == 1


def test_systems_collateral_by_allocation_hour(spark):
    common = {"order_date": D(2022, 1, 3), "order_time": "10:59:00", "warehouse_category": "Entrepot"}
    rows = [_culprit(**common, allocated_at=TS(2022, 1, 3, 11, 1)),
            _victim(**common, allocated_at=TS(2022, 1, 3, 10, 59, 30))]
    attached = {r.line_no: r for r in plan(spark, rows).attached.collect()}
    # The culprit also has a supply problem (no receipt yet), so both flags are set.
    assert attached[2].collateral_it == 1
    assert attached[1].collateral_it == 0


def test_systems_collateral_needs_victim_same_hour(spark):
    common = {"order_date": D(2022, 1, 3), "order_time": "10:59:00", "warehouse_category": "Entrepot"}
    rows = [_culprit(**common, allocated_at=TS(2022, 1, 3, 11, 1)),
            _victim(**common, allocated_at=TS(2022, 1, 3, 11, 0))]
    attached = {r.line_no: r for r in plan(spark, rows).attached.collect()}
    assert attached[2].collateral_it == 0


# ---------------------------------------------------------------- attaching causes

def test_null_container_gets_null_causes(spark):
    attached = plan(spark, [{"container_uid": None}]).attached.collect()
    assert [(r.reservation_lag, r.po_delay_cause, r.collateral_stockout, r.collateral_it)
            for r in attached] == [(None, None, None, None)]


def test_repeated_staging_rows_collapse(spark):
    assert plan(spark, [{}, {}]).attached.count() == 1


def test_two_first_reservations_multiply_the_line(spark):
    # The same line re-created with two creation times keeps two first reservations.
    tables = web_order(9, [(1, "1", "100", TS(2022, 1, 3, 9), [("R1", TS(2022, 1, 4, 14))]),
                           (2, "1", "100", TS(2022, 1, 3, 10), [("R2", TS(2022, 1, 10, 14))])])
    line = {"order_no": 9, "order_date": D(2022, 1, 3), "line_no": 1, "article": 100}
    lags = sorted(r.reservation_lag for r in plan(spark, [line], **tables).attached.collect())
    assert lags == [1, 4]


# ---------------------------------------------------------------- window, holds and signals

def test_window_clamps_to_month_end(spark):
    cfg = PromiseConfig(as_of=TS(2022, 3, 31, 12), window_months=1)
    rows = [{"promised_date": D(2022, 2, 28), "line_no": 1}, {"promised_date": D(2022, 2, 27), "line_no": 2},
            {"promised_date": None, "line_no": 3}]
    kept = orders.rolling_window(builders.lines(spark, rows), cfg).collect()
    assert [r.line_no for r in kept] == [1]


@pytest.mark.parametrize("allocated,held", [(TS(2022, 1, 3, 11, 1, 0), 1), (TS(2022, 1, 3, 11, 0, 59), 0)])
def test_payment_hold_boundary(spark, allocated, held):
    rows = [{"validated_at": TS(2022, 1, 3, 10, 0, 59), "allocated_at": allocated}]
    out = attribution.payment_hold(builders.lines(spark, rows), CFG).collect()
    assert out[0].payment_hold == held


def test_missing_plan_or_receipt_means_late_receipt(spark):
    rows = [{"planned_receipt_at": None, "received_at": TS(2022, 1, 5)},
            {"planned_receipt_at": TS(2022, 1, 5), "received_at": None}]
    out = supply.supply_delay_signals(builders.lines(spark, rows), CFG).collect()
    assert [r.receipt_late for r in out] == [1, 1]


def test_shipped_exactly_at_cutoff_is_not_late(spark):
    rows = [{"shipped_at": TS(2022, 1, 8, 16, 0)}, {"shipped_at": TS(2022, 1, 8, 16, 0, 1)}]
    out = attribution.warehouse_delay_signals(
        builders.lines(spark, [dict(r, cutoff_date=D(2022, 1, 8)) for r in rows]), CFG).collect()
    assert [r.shipped_after_cutoff for r in out] == [0, 1]


# ---------------------------------------------------------------- responsibility

def _code(spark, **kw):
    return plan(spark, [kw]).labelled.collect()[0].responsibility


@pytest.mark.parametrize("fields,code", [
    ({"cancelled": 1, "late": 0}, "CANCELLED"),
    ({"late": 0}, "ON_TIME"),
    ({"late": None}, "TPT_TRANSIT_LATE"),
    ({"allocated_at": TS(2026, 1, 5, 11, 30)}, "SALES_PAYMENT_HOLD"),
    ({"promise_date_error": 1, "channel": "MAG", "availability_code": "A1"}, "IT_AVAILABILITY_CALL"),
    ({"promise_date_error": 1, "channel": "MAG"}, "SALES_DATE_FORCED"),
    ({"promise_date_error": 1}, "IT_PROMISE_CALC"),
    ({"back_ordered": 1, "customer_choice": 1}, "IT_STOCK_MISMATCH"),
    ({"reservation_type": PO_RESERVATION, "warehouse_category": "Autres"}, "SUPPLY_OTHER_WAREHOUSE"),
    ({"reservation_type": PO_RESERVATION, "planned_receipt_at": TS(2026, 1, 20),
      "received_at": TS(2026, 1, 6)}, "SUPPLY_PLAN_AFTER_PROMISE"),
    ({"reservation_type": PO_RESERVATION, "planned_receipt_at": TS(2026, 1, 6),
      "received_at": TS(2026, 1, 7)}, "SUPPLY_RECEIPT_LATE"),
    ({"reservation_type": PO_RESERVATION, "planned_receipt_at": TS(2026, 1, 8),
      "received_at": TS(2026, 1, 7), "block_code": "B", "blocked_days": 2,
      "block_cause": "Cause stock bloqué Appro"}, "SUPPLY_BLOCKED_PROCUREMENT"),
    ({"reservation_type": PO_RESERVATION, "planned_receipt_at": TS(2026, 1, 8),
      "received_at": TS(2026, 1, 7), "block_code": "B", "blocked_days": 2,
      "block_cause": "Cause stock bloqué fournisseur"}, "SUPPLY_BLOCKED_SUPPLIER"),
    ({"reservation_type": PO_RESERVATION, "planned_receipt_at": TS(2026, 1, 8),
      "received_at": TS(2026, 1, 7), "dispatch_late": 1}, "SUPPLY_DISPATCH_LATE"),
    ({"dispatch_cancelled": 1}, "WH_DISPATCH_CANCELLED"),
    ({"inbound_late": 1}, "WH_INBOUND_LATE"),
    ({"picking_late": 1}, "WH_PICKING_LATE"),
    ({"outbound_late": 1, "block_cause": "Cause stock bloqué entrepôt", "blocked_days": 1},
     "WH_STOCK_BLOCKED"),
    # The same cause with a decomposed accent is another text: not the warehouse cause.
    ({"outbound_late": 1, "block_cause": "Cause stock bloqué entrepôt", "blocked_days": 1},
     "TPT_TRANSIT_LATE"),
    ({"picking_started_at": TS(2026, 1, 8, 17, 0), "shipped_at": TS(2026, 1, 8, 18, 0)},
     "WH_PICKING_NOT_STARTED"),
    ({"shipped_at": TS(2026, 1, 8, 18, 0)}, "WH_OUTBOUND_LATE"),
    ({"shipping_data_missing": 1}, "IT_SHIPPING_DATA_LOST"),
    ({"flow_desync": 1}, "TPT_FLOW_DESYNC"),
    ({"handover_issue": 1}, "TPT_HANDOVER_OVER_12H"),
    ({"handover_issue": 2}, "TPT_EDI_LATE"),
    ({"handover_issue": 3}, "TPT_EDI_ACK_MISSING"),
    ({"not_loaded": 1}, "TPT_SCANNED_NOT_LOADED"),
    ({"pickup_late": 1}, "TPT_PICKUP_LATE"),
    ({"appointment_late": 1}, "TPT_APPOINTMENT_LATE"),
    ({"customer_choice": 1, "damaged": 1}, "TPT_CUSTOMER_CHOICE"),
    ({"damaged": 1}, "TPT_DAMAGE_OR_LOSS"),
    ({"carrier": "En attente", "warehouse_shipped_at": None}, "WH_PICKING_NOT_STARTED"),
    ({"carrier": "en attente", "warehouse_shipped_at": None}, "TPT_TRANSIT_LATE"),
])
def test_responsibility_rule(spark, fields, code):
    cfg_rows = {"promised_date": D(2026, 1, 12)}
    assert _code(spark, **{**cfg_rows, **fields}) == code


# ---------------------------------------------------------------- orders and measures

def test_late_orders_need_no_cancel_and_no_choice(spark):
    rows = [{"order_no": 1, "line_no": 1}, {"order_no": 1, "line_no": 2, "cancelled": 1, "late": 0},
            {"order_no": 2, "line_no": 1, "customer_choice": 1, "back_ordered": 1},
            {"order_no": 3, "line_no": 1, "customer_choice": 1},
            {"order_no": 4, "line_no": 1, "late": None}]
    p = plan(spark, [dict(r, promised_date=D(2026, 1, 12), container_uid=f"U{r['order_no']}{r['line_no']}")
                     for r in rows], cfg=PromiseConfig(as_of=TS(2026, 7, 15, 12)))
    assert sorted(r.order_uid for r in p.late_orders.collect()) == ["380-2-2026-01-05"]


def test_measures_return_late_active(spark):
    rows = [{"late_active": 1, "late_active_d2": 7, "promised_date": D(2026, 1, 12)}]
    p = plan(spark, rows, cfg=PromiseConfig(as_of=TS(2026, 7, 15, 12)))
    r = p.fact.collect()[0]
    assert (r.late_kpi, r.late_kpi_d1, r.late_kpi_d2, r.late_kpi_d3) == (1, 0, 1, 0)


def test_order_uid_format_and_nulls(spark):
    rows = [{"order_no": 7, "order_date": D(2022, 1, 3), "line_no": 1, "promised_date": D(2026, 1, 12)},
            {"order_no": 8, "order_date": None, "line_no": 1, "promised_date": D(2026, 1, 12)}]
    p = plan(spark, rows, cfg=PromiseConfig(as_of=TS(2026, 7, 15, 12)))
    got = sorted((r.order_no, r.order_uid, r.late_order_uid) for r in p.fact.collect())
    assert got == [(7, "380-7-2022-01-03", "380-7-2022-01-03"), (8, None, None)]


def test_responsibility_changes(spark):
    def run(*rows):
        return spark.createDataFrame(
            [("001", 1, None, line, 5, None, code) for line, code in rows],
            "store string, order_no long, order_date date, line_no long, article long, container_uid string, "
            "responsibility string")
    # Line 1 changes, 2 only repeats, 3 gains a code, 4 and 5 are in one run each.
    before = run((1, "A"), (2, "B"), (3, "C"), (4, "D"))
    after = run((1, "B"), (2, "B"), (2, "B"), (3, "C"), (3, "A"), (5, "D"))
    changes = reports.responsibility_changes(before, after)
    assert {(r.line_no, *r.before_codes, "->", *r.after_codes) for r in changes.collect()} == {
        (1, "A", "->", "B"), (3, "C", "->", "A", "C")}
    assert reports.responsibility_changes(before, before).count() == 0


def test_current_lines_take_the_last_delivery_of_an_order(spark):
    cols = "store string, order_no long, order_date date, line_no long"
    staged = spark.createDataFrame([("001", 1, None, 1), ("001", 1, None, 2), ("001", 2, None, 1)], cols)
    restated = spark.createDataFrame(
        [(2, "001", 1, None, 3), (2, "001", 1, None, 3), (1, "001", 1, None, 1), (1, "001", 9, None, 1)],
        f"load_no long, {cols}")
    got = sorted((r.order_no, r.line_no) for r in orders.current_lines(staged, restated).collect())
    assert got == [(1, 3), (1, 3), (2, 1), (9, 1)]
