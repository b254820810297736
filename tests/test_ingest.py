"""Log and change-feed ingest on small hand-made inputs, including odd rows."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from storepulse.operators import changes, logs
from storepulse.plans import jobs
from storepulse.sources import sinks

T0 = datetime(2020, 11, 10, 0, 0, 0, tzinfo=timezone.utc)


def app_logs(spark, rows):
    return spark.createDataFrame([(s, T0.replace(second=s % 60), b) for s, b in rows], "seq long, received_at timestamp, body string")


def test_routing_by_exact_type(spark):
    rows = [
        (1, '{"type":"startup","mid":"a"}'),
        (2, '{"type":"Startup","mid":"a"}'),
        (3, '{"type":"event","mid":"a"}'),
        (4, '{"mid":"a"}'),
    ]
    routed, rejects = logs.log_ingest(app_logs(spark, rows))
    got = {r.seq: r.topic for r in routed.collect()}
    assert got == {1: "startup", 2: "event", 3: "event", 4: "event"}
    assert rejects.count() == 0


def test_stamp_replaces_client_ts_and_keeps_other_keys(spark):
    body = '{"type":"event","mid":"a","ts":"1999","pgid":12,"ext":{"net":"4g","tags":[1,2]},"ua":"x"}'
    routed, _ = logs.log_ingest(app_logs(spark, [(7, body)]))
    value = json.loads(routed.first().value)
    assert value["ts"] == int(T0.replace(second=7).timestamp() * 1000)
    assert value["pgid"] == 12 and value["ext"] == {"net": "4g", "tags": [1, 2]} and value["ua"] == "x"


def test_non_objects_are_quarantined_once(spark):
    # Deliberately broken bodies, made up for the test.
    rows = [(1, "ping"), (2, ""), (3, "[1,2]"), (4, '{"type":"event","mi'), (4, '{"type":"event","mi'), (5, "null")]
    routed, rejects = logs.log_ingest(app_logs(spark, rows))
    assert routed.count() == 0
    assert sorted(r.seq for r in rejects.collect()) == [1, 2, 3, 4, 5]


def test_records_bind_text_and_reject_missing_device(spark):
    # Log bodies made up for the test, including ones without a device id.
    rows = [
        (1, '{"type":"event","mid":"a","uid":5,"pgid":12,"itemid":null,"evid":"coupon"}'),
        (2, '{"type":"event","mid":"","evid":"coupon"}'),
        (3, '{"type":"event","evid":"coupon"}'),
        (4, '{"type":"startup","mid":" A ","uid":null}'),
        (4, '{"type":"startup","mid":" A ","uid":null}'),
    ]
    df = app_logs(spark, rows)
    ev = logs.event_records(df).collect()
    assert [(r.seq, r.mid, r.uid, r.pgid, r.itemid) for r in ev] == [(1, "a", "5", "12", None)]
    st = logs.startup_records(df).collect()
    assert [(r.seq, r.mid) for r in st] == [(4, " A ")]
    rej = {(r.seq, r.reason) for r in logs.log_rejects(df).collect()}
    assert rej == {(2, "no_device"), (3, "no_device")}


def change_rows(spark, entries):
    schema = (
        "seq long, arrival_ts timestamp, execute_ts timestamp, database string, table_name string, "
        "entry_type string, event_type string, rows array<struct<after: array<struct<name: string, value: string>>>>"
    )
    data = [
        (seq, T0, T0, db, table, kind, event, [{"after": [{"name": k, "value": v} for k, v in r]} for r in rows])
        for seq, db, table, kind, event, rows in entries
    ]
    return spark.createDataFrame(data, schema)


def test_change_routing_keeps_four_of_nine(spark):
    entries = []
    seq = 0
    for table in ["order_info", "order_detail", "user_info"]:
        for event in ["INSERT", "UPDATE", "DELETE"]:
            seq += 1
            entries.append((seq, "shop", table, "ROWDATA", event, [[("id", str(seq))]]))
    entries.append((99, "shop_audit", "order_info", "ROWDATA", "INSERT", [[("id", "x")]]))
    entries.append((100, "shop", None, "TRANSACTIONEND", None, []))
    recs, _ = changes.change_ingest(change_rows(spark, entries))
    assert sorted((r.seq, r.topic) for r in recs.collect()) == [(1, "order_info"), (4, "order_detail"), (7, "user_info"), (8, "user_info")]


def test_one_entry_three_rows_in_order_and_duplicate_names_rejected(spark):
    entries = [
        (1, "shop", "order_detail", "ROWDATA", "INSERT", [[("id", "a")], [("id", "b")], [("id", "c")]]),
        (2, "shop", "order_detail", "ROWDATA", "INSERT", [[("id", "d"), ("id", "e")]]),
    ]
    recs, rejects = changes.change_ingest(change_rows(spark, entries))
    got = sorted((r.seq, r.row_pos, json.loads(r.value)["id"]) for r in recs.collect())
    assert got == [(1, 0, "a"), (1, 1, "b"), (1, 2, "c")]
    assert [(r.seq, r.reason) for r in rejects.collect()] == [(2, "duplicate_column")]


def test_order_parsing_amount_time_and_phone(spark):
    def order(seq, oid, amount, created, tel):
        return (seq, "shop", "order_info", "ROWDATA", "INSERT",
                [[("id", oid), ("total_amount", amount), ("create_time", created), ("consignee_tel", tel)]])

    # Orders and phone numbers made up for the test, some deliberately malformed.
    entries = [
        order(1, "1", "12.50", "2020-11-10 09:05:00", "00012345678"),
        order(2, "2", " 7 ", "2020-11-10 23:59:59", "123"),
        order(3, "3", "abc", "2020-11-10", None),
        order(4, "4", "NaN", "n/a", "1"),
        order(5, None, "1", "2020-11-10 09:05:00", "1"),
        order(6, "6", "1e3", "2020-11-10 10:00:00", None),
        order(7, "1", "99", "2020-11-11 01:00:00", "x"),
    ]
    df = change_rows(spark, entries)
    got = {r.id: r for r in changes.order_records(df).collect()}
    assert set(got) == {"1", "2", "6"}
    assert got["1"].total_amount == 99.0 and got["1"].seq == 7
    assert got["2"].total_amount == 7.0 and got["2"].consignee_tel == "*******" and got["2"].create_hour == "23"
    assert got["6"].total_amount is None and got["6"].consignee_tel is None
    reasons = {(r.seq, r.reason) for r in changes.order_rejects(changes.topic_images(df, changes.ORDER_INFO)).collect()}
    assert reasons == {(3, "bad_create_time"), (4, "bad_create_time"), (5, "no_id")}


def test_published_startups_read_back_with_the_topic_schema(spark):
    rows = [(1, '{"type":"startup","mid":"a","uid":7,"vs":"1.2","ts":5}'), (2, '{"type":"event","mid":"a","evid":"coupon"}')]
    routed, _ = logs.log_ingest(app_logs(spark, rows))
    got = {r.seq: r for r in logs.read_messages(routed).collect()}
    assert (got[1].mid, got[1].uid, got[1].vs, got[1].ts) == ("a", "7", "1.2", int(T0.replace(second=1).timestamp() * 1000))
    assert (got[2].type, got[2].evid) == ("event", "coupon")


def test_startups_are_stored_without_waiting_for_events(spark, tmp_path):
    # Log bodies made up for the test, including ones without a device id and a broken one.
    # Log bodies made up for the test.
    bodies = ['{"type":"startup","mid":"a"}', '{"type":"startup"}', '{"type":"event","mid":"a"}', '{"type":"event"}', "ping"]
    base = str(tmp_path)
    app_logs(spark, list(enumerate(bodies))).write.parquet(f"{base}/app_logs.parquet")
    assert [r.seq for r in jobs.startup_table(spark, base).collect()] == [0]
    assert not sinks.is_present(spark, jobs._stored_path(spark, base, "event_records"))
    assert [r.seq for r in jobs.event_table(spark, base).collect()] == [2]
    rejects = {(r.seq, r.reason, r.topic) for r in jobs.log_reject_table(spark, base).collect()}
    assert rejects == {(1, "no_device", "startup"), (3, "no_device", "event"), (4, "not_json_object", None)}


def test_published_messages_are_read_once(spark, tmp_path):
    # Log bodies made up for the test.
    base = str(tmp_path)
    app_logs(spark, list(enumerate(['{"type":"event","mid":"a"}', '{"type":"event"}']))).write.parquet(f"{base}/app_logs.parquet")
    assert [r.seq for r in jobs.event_table(spark, base).collect()] == [0]
    stored = spark.read.parquet(jobs._stored_path(spark, base, "event_records"))
    assert {(r.seq, r.usable) for r in stored.collect()} == {(0, "true"), (1, "false")}


def test_stamps_leave_all_other_keys_as_they_are(spark):
    # Log bodies made up for the test: plain ones, and ones that must be taken apart.
    bodies = ['{"type":"startup","n":10}', '{"type":"Startup","ts":5}', '{"a":1,"a":2}', '{"o":{"ts":1},"type":"startup"}', '{"t":"a\\"}"}', "{}", '{ "a" :null}', '{"a":"x}","b":"é"}']
    got = {r.seq: r for r in logs.stamp_and_route(app_logs(spark, list(enumerate(bodies)))).collect()}
    for i, body in enumerate(bodies):
        value = json.loads(got[i].value)
        assert isinstance(value.pop("ts"), int)
        assert value == {k: v for k, v in json.loads(body).items() if k != "ts"}
        assert got[i].topic == ("startup" if value.get("type") == "startup" else "event")



def test_only_bodies_that_may_name_a_startup_are_parsed_for_one(spark):
    # Log bodies made up for the test.
    bodies = ['{"type":"startup","mid":"a"}', '{"type":"\\u0073tartup","mid":"b"}', '{"type":"event","mid":"startup"}', '{"type":"event","mid":"c"}']
    found = logs.startups(app_logs(spark, list(enumerate(bodies))))
    assert {r.mid for r in found.collect()} == {"a", "b"}
    assert "Contains(body" in found._jdf.queryExecution().optimizedPlan().toString()


def test_stamping_reads_only_the_keys_of_plain_bodies(spark):
    # Log bodies made up for the test, some of them broken.
    bodies = ['{"mid":"a","n":1}', '{"mid":"a}"}', '{"mid":"a"}}', '{"mid":"a"}x}', '{"mid":"a","mid":"b"}', '{"mid":a}', "{}", '{"mid":"a\tb"}']
    stamped = logs.stamp_and_route(app_logs(spark, list(enumerate(bodies))))
    values = [json.loads(r.value) if r.is_object else None for r in stamped.orderBy("seq").collect()]
    ts = [int(T0.timestamp() * 1000) + 1000 * i for i in range(len(bodies))]
    assert values == [{"mid": "a", "n": 1, "ts": ts[0]}, {"mid": "a}", "ts": ts[1]}, None, None, {"mid": "b", "ts": ts[4]}, None, {"ts": ts[6]}, None]
    assert "MapType(StringType,StringType" not in stamped._jdf.queryExecution().executedPlan().toString()


def test_stored_tables_are_packed(spark, tmp_path):
    sinks.write_partitions(spark.range(3).selectExpr("id", "'a' AS day"), str(tmp_path / "t"), ["day"])
    files = [p.name for p in (tmp_path / "t").rglob("*.parquet")]
    assert files and all(name.endswith(".zstd.parquet") for name in files)
