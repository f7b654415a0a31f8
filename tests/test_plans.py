"""Physical plans: pruned scans, no Python evaluation, one shuffle for the alert windows."""

from shoplens.plans import activity, alerting


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(activity.first_launch(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<msg_offset:bigint,msg_partition:int,value:string>" in plan
    assert plan.count("from_json") == 1


def test_alert_windows_shuffle_once(spark, data_root):
    plan = _plan(alerting.coupon_alerts(spark, f"{data_root}/sf0.001"))
    assert plan.count("Exchange hashpartitioning") == 1


def test_date_scan_prunes_partitions(spark, data_root, scratch):
    from shoplens.sources import storage

    dau = activity.first_launch(spark, f"{data_root}/sf0.001")
    dau.write.partitionBy("log_date").parquet(f"{scratch}/dau")
    one = storage.scan_date(spark, f"{scratch}/dau", dau.schema, "log_date", "2026-04-07")
    assert "PartitionFilters: [isnotnull(log_date" in _plan(one)
    assert one.count() == dau.where("log_date = '2026-04-07'").count()


def test_one_day_seen_set_is_broadcast(spark, data_root):
    plan = _plan(activity.unseen_devices_one_day(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
