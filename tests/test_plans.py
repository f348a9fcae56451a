"""Physical plans have the shape the jobs rely on at scale."""

from eventide.plans import clickstream, logins, sensors, shop, text, weblog


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_items_prunes_pushes_and_limits_per_task(spark, sf001):
    p = plan(clickstream.hot_items(spark, sf001))
    assert "PushedFilters: [IsNotNull(behavior), EqualTo(behavior,pv)]" in p
    assert "ReadSchema: struct<item_id:bigint,behavior:string,ts:timestamp>" in p
    assert "WindowGroupLimit" in p
    assert "Python" not in p


def test_sliding_counts_pre_aggregate_panes(spark, sf001):
    p = plan(weblog.hot_urls(spark, sf001))
    assert p.count("HashAggregate") >= 4
    assert "Expand" not in p


def test_column_jobs_stay_in_the_jvm(spark, sf001):
    for df in (clickstream.unique_visitors_bloom(spark, sf001),
               logins.login_fail_sequence(spark, sf001),
               sensors.sensor_running_max(spark, sf001),
               sensors.sensor_gate(spark, sf001),
               clickstream.browse_before_buy(spark, sf001)):
        p = plan(df)
        assert "Python" not in p and "ArrowEval" not in p


def test_keyed_scans_partition_by_key_and_bucket(spark, sf001):
    p = plan(sensors.sensor_running_max(spark, sf001))
    assert "_bk" in p
    assert "Window [max" in p
    assert "Join" not in p  # the carry comes as a row, so rows are shuffled once


def test_sessions_shuffle_the_rows_once(spark, sf001):
    p = plan(clickstream.user_sessions(spark, sf001))
    assert p.count("Exchange hashpartitioning") == 1
    assert "Exchange hashpartitioning(user_id" in p


def test_funnel_shuffles_the_rows_once(spark, sf001):
    p = plan(shop.purchase_funnel(spark, sf001))
    assert p.count("Exchange hashpartitioning") == 2  # the rows, and counts for each item


def test_bloom_bits_are_worked_out_once_for_each_user(spark, sf001):
    steps = plan(clickstream.unique_visitors_bloom(spark, sf001)).splitlines()
    fan_out = next(i for i, line in enumerate(steps) if "Generate explode" in line)
    users = next(line for line in steps[fan_out:] if "HashAggregate" in line)
    assert "keys=[_u#" in users  # not a user in each window


def test_allowed_lateness_reads_the_text_twice(spark, sf001):
    from eventide.plans import ticks

    p = plan(ticks.tick_allowed_lateness(spark, sf001))
    assert p.count("FileScan") == 2  # the frontier's bucket table, and the rows


def test_interval_join_uses_time_bucket_key(spark, sf001):
    p = plan(clickstream.browse_before_buy(spark, sf001))
    assert "_bucket" in p
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_single_partition_steps_only_see_bucket_tables(spark, sf001):
    from eventide.operators.lateness import route_late_rows
    from eventide.plans import ticks

    for df in (ticks.tick_window_late_output(spark, sf001),
               route_late_rows(ticks.tick_rows(spark, sf001), "line_no", "ts", 0.0),
               ticks.tick_allowed_lateness(spark, sf001)):
        lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
        singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
        assert singles
        for i in singles:
            assert "HashAggregate(keys=[_bk" in lines[i + 1]
        # The frontier's own broadcast is the bucket table; any other is
        # Spark's choice under its size threshold.
        assert any("BroadcastExchange" in lines[i] and "_r_bk" in lines[i + 1]
                   for i in range(len(lines) - 1))
        assert not any("BroadcastNestedLoopJoin" in line or "CartesianProduct" in line
                       for line in lines)


def test_lines_without_words_are_kept_without_a_join(spark, sf001):
    p = plan(text.lateral_split_outer(spark, sf001))
    assert "Generate" in p
    assert "Join" not in p and "Exchange" not in p


def test_windows_of_a_ranking_are_not_shuffled_before_the_limit(spark, sf001):
    for df in (clickstream.hot_items(spark, sf001), clickstream.hot_items_sql(spark, sf001),
               weblog.hot_urls(spark, sf001)):
        steps = plan(df).splitlines()
        fan_out = next(i for i, line in enumerate(steps) if "Generate explode" in line)
        # From the result down: one exchange, of rows that passed the limit in their task.
        above = [line for line in steps[:fan_out] if "Exchange" in line or "WindowGroupLimit" in line]
        assert len([line for line in above if "Exchange" in line]) == 1
        assert "WindowGroupLimit" in above[-1]


def test_rare_items_are_left_out_before_the_fan_out(spark, sf001):
    for df in (clickstream.hot_items_report(spark, sf001), clickstream.hot_items_sql(spark, sf001)):
        steps = plan(df).splitlines()
        fan_out = next(i for i, line in enumerate(steps) if "Generate explode" in line)
        assert any("BroadcastHashJoin" in line and "around" in line for line in steps[fan_out:])
