"""Current orders, their reconciliation and the way to a purchase; all records are made up for the tests."""

from __future__ import annotations

import datetime as dt

from storepulse import schemas
from storepulse.operators import changes, orders

START = dt.datetime(2024, 5, 1, 9)
CREATED = "2024-05-01 08:00:00"


def at(minutes):
    return START + dt.timedelta(minutes=minutes)


def change(seq, minutes, table, *images, event="INSERT"):
    rows = [{"after": [{"name": k, "value": v} for k, v in (i.items() if isinstance(i, dict) else i)]} for i in images]
    return seq, at(minutes), at(minutes), "shop", table, "ROWDATA", event, rows


def feed(spark, *entries):
    return spark.createDataFrame(list(entries), schemas.INPUT_SCHEMAS["db_changes"])


def order(**values):
    return {"id": "1", "create_time": CREATED, "order_status": "1001", "total_amount": "5", **values}


def test_the_last_commit_wins_whatever_arrives_last(spark):
    paid = change(1, 5, "order_info", order(order_status="1002", user_id=None), event="UPDATE")
    versions = orders.order_versions(
        feed(
            spark, paid, paid, change(2, 0, "order_info", order(user_id="u")),  # the insert arrives after the update, which is replayed
            change(3, 9, "order_info", order(order_status="1002", create_time="2024-05-02 00:00:00", total_amount="x"), event="UPDATE"),
            change(4, 1, "order_info", order(id="only updated", order_status="1003"), event="UPDATE"),
            change(5, 1, "order_info", order(id=None), order(create_time="n/a"), [("id", "1"), ("id", "2")]), change(6, 20, "order_info", {}, event="DELETE"),
        )
    )
    found = {r["id"]: r for r in orders.order_current(versions).collect()}
    first = found["1"]
    assert (first["versions"], first["order_status"], first["user_id"], first["total_amount"]) == (3, "1002", None, None)
    assert (first["create_date"], first["changed_at"], first["paid_at"], first["shipped_at"]) == (dt.date(2024, 5, 2), at(9), at(5), None)
    assert (found["only updated"]["shipped_at"], len(found)) == (at(1), 2)
    assert sorted(r["reason"] for r in versions.where("reason IS NOT NULL").collect()) == ["bad_create_time", "duplicate_column", "no_id"]


def test_disagreeing_orders_are_listed(spark):
    def line(id, order_id, price, number="1"):
        return {"id": id, "order_id": order_id, "order_price": price, "sku_num": number}

    def payment(id, order_id, amount):
        return {"id": id, "order_id": order_id, "total_amount": amount}

    names = {"agrees": "0.30", "unpaid": "2", "no amount": "?", "no lines": "1", "lines": "1", "paid": "1", "unknown price": "1"}
    paid = change(4, 0, "payment_info", payment("a", "agrees", "0.1"), payment("b", "agrees", " 0.20 "), payment("c", "paid", "3"), payment("d", None, "9"))
    raw = feed(
        spark, change(1, 0, "order_info", *[order(id=i, total_amount=a) for i, a in names.items()]),
        change(2, 0, "order_detail", line("1", "agrees", "0.1", "3"), line("2", "unpaid", "2"), line("3", "no amount", "2"), line("4", "lines", "0.5"),
               line("5", "paid", "1"), line("6", "unknown price", "?"), line("7", "unknown price", "4"), line("8", "lost order", "4")),
        change(3, 0, "payment_info", payment("c", "paid", "1")), paid, paid,
    )
    found = orders.order_reconciliation(changes.order_records(raw), changes.order_line_records(raw), orders.payments(raw)).collect()
    assert {r["order_id"]: r["issues"] for r in found} == {
        "no amount": ["no_amount"], "no lines": ["no_lines"], "lines": ["lines_differ"], "paid": ["payment_differs"], "lost order": ["no_order"],
    }
    assert [(r["order_amount"], r["line_amount"], r["paid_amount"]) for r in found if r["order_id"] == "paid"] == [(1.0, 1.0, 3.0)]
