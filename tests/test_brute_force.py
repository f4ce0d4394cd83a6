"""Queries without reference SQL checked against brute-force Python over the same rows."""

import datetime as dt
from collections import defaultdict

from custodian.operators.ledger import LedgerState
from custodian.plans import custody, ledger_reports
from custodian.session import prepare
from custodian.sources.calls import read_clean_calls


def test_late_calls_brute_force(spark, small_dir):
    prepare(spark)
    calls = read_clean_calls(spark, small_dir)
    rows = [r.asDict() for r in calls.select("ledger", "seq", "ingested_at").collect()]
    by_ledger = defaultdict(list)
    for r in rows:
        by_ledger[r["ledger"]].append(r)
    want = {}
    for ledger, rs in by_ledger.items():
        for r in rs:
            seen = [o["seq"] for o in rs if o["ingested_at"] < r["ingested_at"]]
            if seen and max(seen) > r["seq"]:
                want[(ledger, r["seq"])] = max(seen)
    got = {(r["ledger"], r["seq"]): r["max_seen_seq"] for r in ledger_reports.late_calls(calls).collect()}
    assert got == want


def test_daily_snapshot_brute_force(spark, tiny_dir):
    prepare(spark)
    state = LedgerState(read_clean_calls(spark, tiny_dir))
    ups = [r.asDict() for r in state.accepted_updates.select("ledger", "item_id", "seq", "status", "ts").collect()]
    days = sorted({u["ts"].date() for u in ups})
    d, last = days[0], days[-1]
    want = {}
    while d <= last:
        end = dt.datetime.combine(d + dt.timedelta(days=1), dt.time())
        best = {}
        for u in ups:
            if u["ts"] < end:
                k = (u["ledger"], u["item_id"])
                if k not in best or u["seq"] > best[k]["seq"]:
                    best[k] = u
        for u in best.values():
            want[(d, u["status"])] = want.get((d, u["status"]), 0) + 1
        d += dt.timedelta(days=1)
    got = {(r["day"], r["status"]): r["items"] for r in custody.daily_status_snapshot(state.accepted_updates).collect()}
    assert got == want


def test_history_from_logs_brute_force(spark, tiny_dir):
    from custodian.jobs import logs as log_jobs

    decoded = [r.asDict() for r in log_jobs.decode_event_logs(spark, tiny_dir).filter("error IS NULL").collect()]
    by_item = defaultdict(list)
    for r in decoded:
        if r["event"] in ("ItemUpdated", "ItemRegistered"):
            by_item[(r["ledger"], r["item_topic"])].append(r)
    want = {}
    for key, rs in by_item.items():
        rs.sort(key=lambda r: r["seq"])
        index, last_hash = 0, "0x" + "0" * 64
        for r in rs:
            if r["event"] == "ItemRegistered":
                last_hash = r["item_hash"]
            else:
                want[(r["ledger"], r["seq"])] = (r["item_topic"], index, r["actor"], r["status"], r["note"], last_hash)
                index += 1
    got = {
        (r["ledger"], r["seq"]): (r["item_topic"], r["update_index"], r["actor"], r["status"], r["note"], r["item_hash"])
        for r in log_jobs.history_from_logs(spark, tiny_dir).collect()
    }
    assert got == want


def test_resolve_event_items_brute_force(spark, tiny_dir):
    from custodian.functions.keccak import keccak256_many
    from custodian.jobs import labels, logs as log_jobs

    ids = sorted({r[0] for r in labels.known_item_ids(spark, tiny_dir).collect() if r[0] is not None})
    digest = {"0x" + d.hex(): i for i, d in zip(ids, keccak256_many([i.encode("utf-8") for i in ids]))}
    decoded = log_jobs.decode_event_logs(spark, tiny_dir).filter("error IS NULL AND event IN ('ItemUpdated', 'ItemRegistered')")
    want = {(r["ledger"], r["seq"]): (r["event"], r["item_topic"], digest.get(r["item_topic"])) for r in decoded.collect()}
    got = {(r["ledger"], r["seq"]): (r["event"], r["item_topic"], r["item_id"]) for r in log_jobs.resolve_event_items(spark, tiny_dir).collect()}
    assert got == want
    assert any(v[2] is not None for v in want.values())


def _python_scan(text):
    import json

    from tests.jsref import js_number_text

    def reject(_):
        raise ValueError("not RFC 8259")

    try:
        value = json.loads(text, parse_constant=reject)
    except (ValueError, RecursionError):
        return ("raw", text, None)
    if value is None:
        return ("raw", text, None)
    item_id = item_hash = None
    if isinstance(value, dict):
        v = value.get("itemId")
        if isinstance(v, str):
            item_id = v
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            item_id = js_number_text(float(v))
        h = value.get("itemHash")
        if isinstance(h, str) and h != "":
            item_hash = h
    return ("json", item_id, item_hash)


def test_resolve_scans_matches_python_json(spark, small_dir, odd_dir):
    from custodian.jobs import labels

    for folder in (small_dir, odd_dir):
        scans = {r["scan_id"]: r["decoded_text"] for r in spark.read.parquet(f"{folder}/label_scans.parquet").collect()}
        got = {r["scan_id"]: (r["scan_kind"], r["item_id"], r["item_hash"]) for r in labels.resolve_scans(spark, folder).collect()}
        want = {k: _python_scan(t) for k, t in scans.items()}
        bad = {k: (scans[k], got[k], want[k]) for k in scans if got[k] != want[k]}
        assert bad == {}


def test_web_label_payloads_match_python_json(spark, small_dir):
    import json

    from custodian.functions.keccak import keccak256_many
    from custodian.jobs import labels

    reqs = spark.read.parquet(f"{small_dir}/label_requests.parquet").collect()
    want = {}
    for r in reqs:
        if r["item_id"] is None or r["item_id"] == "":
            continue
        created = r["requested_at"].astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.") + "%03dZ" % (r["requested_at"].microsecond // 1000)
        pre = json.dumps({"itemId": r["item_id"], "createdAt": created}, separators=(",", ":"), ensure_ascii=False)
        h = "0x" + keccak256_many([pre.encode("utf-8")])[0].hex()
        payload = json.dumps({"itemId": r["item_id"], "itemHash": h, "createdAt": created}, separators=(",", ":"), ensure_ascii=False)
        want[r["request_id"]] = (r["item_id"], created, h, payload)
    got = {r["request_id"]: (r["item_id"], r["created_at"], r["item_hash"], r["payload"]) for r in labels.web_label_payloads(spark, small_dir).collect()}
    assert got == want


def test_appends_keep_earlier_rows(spark, tiny_dir, tmp_path):
    from custodian.jobs import labels

    out = str(tmp_path / "appends")
    first = labels.append_deployments(spark, tiny_dir, out).count()
    again = labels.append_deployments(spark, tiny_dir, out).count()
    log_rows = spark.read.parquet(f"{tiny_dir}/deployment_log.parquet").count()
    assert (first, again) == (log_rows, 2 * log_rows)

    catalog = labels.append_catalog(spark, tiny_dir, str(tmp_path / "catalog"))
    existing = spark.read.parquet(f"{tiny_dir}/catalog_items.parquet").count()
    kept = labels.normalize_items(spark, tiny_dir).count()
    assert catalog.count() == existing + kept


def test_batch_reports_are_replaced_not_doubled(spark, tiny_dir, tmp_path):
    from custodian.jobs import labels

    out = str(tmp_path / "reports")
    first = sorted(tuple(r) for r in labels.write_batch_report(spark, tiny_dir, out).collect())
    again = sorted(tuple(r) for r in labels.write_batch_report(spark, tiny_dir, out).collect())
    assert first == again
    manifest = labels.batch_manifest(spark, tiny_dir)
    assert len(first) == manifest.count()
    folders = {p.name for p in (tmp_path / "reports").iterdir() if p.name.startswith("batch_id=")}
    assert folders == {"batch_id=" + r[0] for r in manifest.select("batch_id").distinct().collect()}


def test_registration_check_run_brute_force(spark, small_dir):
    from custodian.functions.keccak import keccak256_many
    from custodian.jobs import labels, ledger as ledger_jobs, logs as log_jobs

    zero = "0x" + "0" * 64
    latest = {r["network"]: r["ledger"] for r in labels.latest_deployment(spark, small_dir).collect()}
    probes = sorted({r["item_id"] for r in labels.resolve_scans(spark, small_dir).collect() if r["item_id"] is not None})
    topic = {p: "0x" + d.hex() for p, d in zip(probes, keccak256_many([p.encode("utf-8") for p in probes]))}
    state = ledger_jobs.ledger_state(spark, small_dir)
    replayed = {r[0] for r in state.calls.select("ledger").distinct().collect()}
    call_hash = {(r["ledger"], r["item_id"]): r["item_hash"] for r in state.registry.collect() if r["item_hash"] != zero}
    logs_reg = {}
    for r in log_jobs.decode_event_logs(spark, small_dir).filter("error IS NULL AND event = 'ItemRegistered'").collect():
        if r["item_hash"] != zero:
            key = (r["ledger"], r["item_topic"])
            if key not in logs_reg or r["seq"] > logs_reg[key][0]:
                logs_reg[key] = (r["seq"], r["item_hash"])
    want = set()
    for network, ledger in latest.items():
        for p in probes:
            if ledger in replayed:
                found = call_hash.get((ledger, p))
            else:
                found = logs_reg.get((ledger, topic[p]), (None, None))[1]
            h = found or zero
            want.add((network, ledger, p, h, None if h == zero else found is not None))
    got = {tuple(r) for r in log_jobs.registration_check_run(spark, small_dir).collect()}
    assert got == want


def test_scan_lookup_and_stats_brute_force(spark, small_dir):
    from custodian.jobs import labels, ledger as ledger_jobs

    resolved = {r["scan_id"]: (r["scan_kind"], r["item_id"]) for r in labels.resolve_scans(spark, small_dir).collect()}
    board = defaultdict(list)
    for r in ledger_jobs.item_status_board(spark, small_dir).collect():
        board[r["item_id"]].append((r["ledger"], r["status"], r["actor"], r["update_count"]))
    want = set()
    for sid, (kind, item) in resolved.items():
        hits = board.get(item, []) if item is not None else []
        if not hits:
            want.add((sid, kind, item, None, None, None, None, "No updates"))
        for ledger, status, actor, n in hits:
            want.add((sid, kind, item, ledger, status, actor, n, None))
    got = {
        (r["scan_id"], r["scan_kind"], r["item_id"], r["ledger"], r["status"], r["actor"], r["update_count"], r["error"])
        for r in labels.scan_lookup(spark, small_dir).collect()
    }
    assert got == want

    known = {r[0] for r in labels.known_item_ids(spark, small_dir).collect()}
    scans = spark.read.parquet(f"{small_dir}/label_scans.parquet").collect()
    stats = defaultdict(lambda: [0, set(), 0, 0])
    for s in scans:
        kind, item = resolved[s["scan_id"]]
        key = (s["scanned_at"].date(), kind)
        stats[key][0] += 1
        stats[key][1].add(s["device_id"])
        stats[key][2] += item is None
        stats[key][3] += item in known
    want_stats = {k: (v[0], len(v[1]), v[2], v[3]) for k, v in stats.items()}
    got_stats = {(r["day"], r["scan_kind"]): (r["scans"], r["devices"], r["unresolved"], r["known"]) for r in labels.scan_resolution_stats(spark, small_dir).collect()}
    assert got_stats == want_stats


def test_approximate_answers_within_their_bounds(spark, small_dir):
    from custodian.jobs import ledger as ledger_jobs

    state = ledger_jobs.ledger_state(spark, small_dir)
    ups = [r.asDict() for r in state.accepted_updates.select("ledger", "item_id", "update_index", "actor", "status", "ts").collect()]
    items = defaultdict(set)
    for u in ups:
        items[u["actor"]].add((u["ledger"], u["item_id"]))
    for r in ledger_jobs.approx_distinct_items_per_actor(spark, small_dir).collect():
        exact = len(items[r["actor"]])
        assert abs(r["items"] - exact) <= 0.05 * exact

    senders = defaultdict(set)
    for c in state.calls.select("ts", "sender").collect():
        senders[c["ts"].date()].add(c["sender"].lower())
    for r in ledger_jobs.approx_distinct_senders_per_day(spark, small_dir).collect():
        exact = len(senders[r["day"]])
        assert abs(r["senders"] - exact) <= 0.05 * exact

    by_item = defaultdict(dict)
    for u in ups:
        by_item[(u["ledger"], u["item_id"])][u["update_index"]] = u
    dwell = defaultdict(list)
    for hist in by_item.values():
        for i, u in hist.items():
            if i + 1 in hist:
                dwell[u["status"]].append(int((hist[i + 1]["ts"] - u["ts"]).total_seconds()))
    for r in ledger_jobs.approx_dwell_quantiles(spark, small_dir).collect():
        values = sorted(dwell[r["status"]])
        n = len(values)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
