"""Queries without reference SQL, checked against brute force, bounds or other queries."""

import json

from shoplens.operators import rings
from shoplens.plans import activity, alerting, common, dashboard


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_device = {}
    for uid, mid in pairs:
        find(uid)
        by_device.setdefault(mid, []).append(uid)
    for uids in by_device.values():
        for other in uids[1:]:
            a, b = find(uids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for uid in parent:
        groups.setdefault(find(uid), set()).add(uid)
    out = {}
    for members in groups.values():
        if len(members) < 2:
            continue
        devices = {m for u, m in pairs if u in members}
        for u in members:
            out[u] = (min(members), len(members), len(devices))
    return out


def test_rings_match_union_find(spark, data_root):
    data = f"{data_root}/sf0.01"
    pairs = [(r.uid, r.mid) for r in rings.claim_edges(common.actions(spark, data)).collect()]
    got = {r.uid: (r.ring_id, r.ring_size, r.ring_devices) for r in alerting.account_device_rings(spark, data).collect()}
    assert got == _union_find(pairs)


def test_rings_on_made_up_chain(spark, scratch):
    # Made-up claims: a-b share d1, b-c share d2, c-d share d3; e claims alone.
    edges = spark.createDataFrame([("a", "d1"), ("b", "d1"), ("b", "d2"), ("c", "d2"), ("c", "d3"),
                                   ("d", "d3"), ("e", "d4")], "uid string, mid string")
    labels = rings.components(edges, scratch)
    got = {r.uid: (r.ring_id, r.ring_size, r.ring_devices) for r in rings.rings(edges, labels).collect()}
    assert got == {u: ("a", 4, 3) for u in "abcd"}


def test_approximate_counts_within_bound(spark, data_root):
    data = f"{data_root}/sf0.01"
    exact = {r.log_date: r.dau for r in activity.dau_total(spark, data).collect()}
    est = {r.log_date: r.dau_est for r in activity.dau_approx(spark, data).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.06 * exact[d] + 1 for d in exact)
    exact_h = {(r.log_date, r.log_hour): r.active for r in activity.hourly_active(spark, data).collect()}
    est_h = {(r.log_date, r.log_hour): r.active_est for r in activity.hourly_active_approx(spark, data).collect()}
    assert est_h.keys() == exact_h.keys()
    assert all(abs(est_h[k] - exact_h[k]) <= 0.06 * exact_h[k] + 1 for k in exact_h)


def test_preview_rows_come_from_first_launch(spark, data_root):
    data = f"{data_root}/sf0.001"
    preview = activity.stream_preview(spark, data).collect()
    full = {tuple(r) for r in activity.first_launch(spark, data).collect()}
    assert len(preview) == 10 and all(tuple(r) in full for r in preview)


def test_dashboard_json_matches_tiles_and_hours(spark, data_root):
    data = f"{data_root}/sf0.001"
    texts = {r.dt: r for r in dashboard.realtime_total_json(spark, data).collect()}
    day = max(texts)
    tiles = json.loads(texts[day].totals)
    expected = dashboard.realtime_total(spark, data, date=day).orderBy("pos").collect()
    assert [(t["id"], t["name"], t.get("value")) for t in tiles] == [(r.id, r.name, r.value) for r in expected]
    hours = json.loads(texts[day].dau_hours)
    rows = dashboard.realtime_hours(spark, data, date=day).collect()
    assert {r.hour: r.today for r in rows} == hours["today"]
    assert {r.hour: r.yesterday for r in rows} == hours["yesterday"]
