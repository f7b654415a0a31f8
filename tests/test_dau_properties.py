"""Properties of the device-day operators on generated launches."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shoplens.operators import activity, ingest
from tests.helpers import launch, msg, topic_df

DAY = 86_400_000
BASE = 1_704_067_200_000  # 2024-01-01 00:00 UTC

launch_st = st.lists(
    st.tuples(st.sampled_from(["d1", "d2", " d1", "d3"]), st.sampled_from(["u1", "u2", None]),
              st.integers(min_value=0, max_value=3 * DAY - 1),
              st.booleans()),
    min_size=1, max_size=30)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(launch_st, st.integers(min_value=1, max_value=5))
def test_first_launch_model_and_laws(spark, raw, parts):
    # Made-up launches; some are delivered twice.
    recs = []
    for off, (mid, uid, t, twice) in enumerate(raw):
        recs.append(msg(off, launch(mid, uid, BASE + t)))
        if twice:
            recs.append(msg(off, launch(mid, uid, BASE + t)))
    df = topic_df(spark, recs).repartition(parts)
    dau = activity.first_launch(ingest.startup_logs(df, dedup=False))
    got = {(r.log_date, r.mid): (r.ts, r.uid) for r in dau.collect()}

    model = {}
    for off, (mid, uid, t, _) in enumerate(raw):
        ts = BASE + t
        key = (f"2024-01-{1 + t // DAY:02d}", mid)
        if key not in model or (ts, off) < model[key][0]:
            model[key] = ((ts, off), uid)
    assert got == {k: (v[0][0], v[1]) for k, v in model.items()}

    totals = {r.log_date: r.dau for r in activity.dau_total(dau).collect()}
    hourly = activity.dau_hourly(dau).collect()
    for d, n in totals.items():
        assert sum(r.devices for r in hourly if r.log_date == d) == n
    news = {r.log_date: r.new_mid for r in activity.new_devices(ingest.startup_logs(df)).collect()}
    assert sum(news.values()) == len({k[1] for k in model})
    assert all(news[d] <= totals[d] for d in news)
