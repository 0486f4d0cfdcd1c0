"""Every library job against the SQL that states its result, and plan-shape checks."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from compare import assert_same, duck_rows, spark_rows

from rillet.plans import catalog, changes, commerce, events, logs, people, records, text, tuples, words
from rillet.streaming import events as streamed_events
from rillet.streaming import jobs, unmatched

CASES = [
    (events.json_events_parse, events.JSON_PARSE_SQL),
    (events.json_event_window_counts, events.WINDOW_COUNTS_SQL),
    (events.late_event_report, events.LATE_REPORT_SQL),
    (logs.log_level_window_counts, logs.LEVEL_WINDOW_COUNTS_SQL),
    (logs.log_line_validation, logs.VALIDATION_SQL),
    (logs.log_event_time_parse, logs.EVENT_TIME_SQL),
    (logs.log_level_extract, logs.LEVEL_EXTRACT_SQL),
    (logs.log_levels_per_host_hour, logs.HOST_HOUR_SQL),
    (commerce.orders_customer_join, commerce.ORDERS_CUSTOMER_SQL),
    (commerce.customer_orders_left_join, commerce.CUSTOMER_ORDERS_SQL),
    (commerce.nation_cogroup, commerce.NATION_COGROUP_SQL),
    (commerce.customer_part_zip, commerce.CUSTOMER_PART_ZIP_SQL),
    (records.records_in_ledger_ranges, records.COVERING_SQL),
    (records.count_records, records.COUNT_SQL),
    (records.record_offsets_capture, records.CAPTURE_SQL),
    (records.ledger_offsets_restore, records.RESTORE_SQL),
    (records.records_dedup, records.DEDUP_SQL),
    (records.records_per_key, records.PER_KEY_SQL),
    (records.value_bytes_by_key, records.VALUE_BYTES_SQL),
    (records.first_records, records.FIRST_RECORDS_SQL),
    (records.key_cardinality_approx, records.KEY_CARDINALITY_EXACT_SQL),
    (people.person_file_load, people.PERSONS_SQL),
    (people.people_max_age, people.MAX_AGE_SQL),
    (people.people_upper_names, people.UPPER_NAMES_SQL),
    (people.people_sorted_by_name, people.SORTED_BY_NAME_SQL),
    (people.mean_age_by_name, people.MEAN_AGE_SQL),
    (people.ages_by_name, people.AGES_SQL),
    (people.distinct_person_lines, people.DISTINCT_LINES_SQL),
    (people.people_catalog_table, people.PERSONS_SQL),
    (tuples.route_by_f0, tuples.ROUTES_SQL),
    (tuples.sum_f2, tuples.SUM_F2_SQL),
    (tuples.tuples_sorted_by_expr, tuples.SORTED_BY_EXPR_SQL),
    (tuples.zero_route_minus_one_route, tuples.ZERO_MINUS_ONE_SQL),
    (tuples.tuples_as_report_lines, tuples.REPORT_LINES_SQL),
    (tuples.tuples_key_by_remainder, tuples.KEY_BY_REMAINDER_SQL),
    (tuples.tuples_filter_remainder, tuples.FILTER_REMAINDER_SQL),
    (tuples.tuples_double_per_partition, tuples.DOUBLE_SQL),
    (tuples.tuples_partition_by_key, tuples.PARTITION_BY_KEY_SQL),
    (tuples.partition_max_sum, tuples.PARTITION_MAX_SUM_SQL),
    (tuples.tuples_coalesce, tuples.ALL_TUPLES_SQL),
    (tuples.tuples_rebalance, tuples.ALL_TUPLES_SQL),
    (tuples.seeded_sum_by_buckets, tuples.SEEDED_SUM_SQL),
    (tuples.fold_sum_by_buckets, tuples.FOLD_SUM_SQL),
    (tuples.foreach_partition_sink, tuples.ALL_TUPLES_SQL),
    (changes.changelog_rows, changes.CHANGELOG_SQL),
    (changes.person_mirror_upsert, changes.MIRROR_SQL),
    (changes.user_mutations_apply, changes.MUTATIONS_SQL),
    (text.word_count_batch, text.WORD_COUNT_SQL),
    (text.word_count_sql, text.WORD_COUNT_NONWORD_SQL),
    (text.word_count_per_batch_interval, text.WORD_COUNT_INTERVAL_SQL),
    (text.word_count_upper_windows, text.WORD_COUNT_UPPER_SQL),
    (text.text_tokens, text.TEXT_TOKENS_SQL),
    (text.text_upper, text.TEXT_UPPER_SQL),
    (text.words_in_both_sources, text.WORDS_IN_BOTH_SQL),
    (text.word_counts_to_text_file, text.WORD_COUNT_LINES_SQL),
    (words.word_tumbling_sums, words.TUMBLING_SUMS_SQL),
    (words.word_sliding_sums, words.SLIDING_SUMS_SQL),
    (words.window_all_totals, words.WINDOW_ALL_SQL),
    (words.word_sessions, words.SESSIONS_SQL),
    (words.word_running_totals_batch, words.RUNNING_TOTALS_SQL),
    (words.word_running_totals, words.RUNNING_TOTALS_SQL),
    (words.word_totals_stateful, words.WORD_TOTALS_SQL),
    (words.word_totals_batch, words.WORD_TOTALS_SQL),
    (words.word_window_avg, words.WINDOW_AVG_SQL),
    (words.word_window_report, words.WINDOW_REPORT_SQL),
    (words.top_words_per_hour, words.TOP_WORDS_SQL),
    (words.distinct_words_approx_per_hour, words.DISTINCT_WORDS_EXACT_SQL),
    (words.ticks_concat_per_minute, words.CONCAT_SQL),
    (words.expand_counts_to_rows, words.EXPAND_SQL),
    (words.filter_by_shared_word_set, words.SHARED_WORDS_SQL),
    (words.first_tick, words.FIRST_TICK_SQL),
    (words.total_n_metric, words.TOTAL_N_SQL),
    (words.trending_word_scores, words.TRENDING_SQL),
    (jobs.word_totals_after_restart, words.WORD_TOTALS_SQL),
    (text.word_pair_counts, text.WORD_PAIRS_SQL),
    (text.feed_word_weights, text.WORD_WEIGHTS_SQL),
    (records.message_log_catch_up, records.CATCH_UP_SQL),
    (records.consumer_lag_history, records.LAG_SQL),
    (records.records_latest_per_key, records.LATEST_SQL),
    (changes.row_version_history, changes.VERSIONS_SQL),
    (changes.change_feed_audit, changes.AUDIT_SQL),
    (logs.log_ingest_incremental, logs.LOG_INGEST_SQL),
    (logs.log_table_by_day, logs.LOG_TABLE_SQL),
    (people.people_reconciliation, people.RECONCILIATION_SQL),
    (unmatched.unaudited_messages, unmatched.UNAUDITED_SQL),
    (events.device_rate_alerts, events.RATE_ALERTS_SQL),
    (logs.error_cascades, logs.ERROR_CASCADES_SQL),
    (text.feed_reposts, text.REPOSTS_SQL),
    (changes.row_origins, changes.ORIGINS_SQL),
]
WITHOUT_SQL = [
    records.records_resume_from_ledger, text.text_and_record_lines_union, people.person_tee_age_28,
    tuples.sample_tuples_half, catalog.table_schema_listing, catalog.custom_source_rows,
    records.record_word_counts_with_offsets, events.event_delay_quantiles,
    streamed_events.json_event_window_counts_stream, streamed_events.log_level_window_counts_stream,
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_tables(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


@pytest.mark.parametrize("job", WITHOUT_SQL, ids=lambda f: f.__name__)
def test_job_returns_rows_on_odd_tables(spark, odd, job):
    assert job(spark, odd).count() > 0


@pytest.fixture(scope="module")
def empty(sf001, tmp_path_factory) -> str:
    """All tables without their rows."""
    folder = tmp_path_factory.mktemp("empty")
    for name in os.listdir(sf001):
        pq.write_table(pq.read_schema(f"{sf001}/{name}").empty_table(), folder / name)
    return str(folder)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_empty_tables(spark, empty, job, sql):
    assert_same(job(spark, empty), sql, empty)


@pytest.mark.parametrize("job", WITHOUT_SQL, ids=lambda f: f.__name__)
def test_job_runs_on_empty_tables(spark, empty, job):
    job(spark, empty).collect()


def test_delay_quantiles_have_the_right_ranks(spark, sf001):
    delays = {}
    valid = events.valid_events(spark.read.parquet(f"{sf001}/json_events.parquet"))
    for r in valid.selectExpr("name", "unix_millis(received_at) - time_ms AS delay").collect():
        delays.setdefault(r.name, []).append(r.delay)
    got = {r.name: r for r in events.event_delay_quantiles(spark, sf001).collect()}
    assert set(got) == set(delays)
    for name, own in delays.items():
        assert got[name].cnt == len(own)
        for share, value in ((0.5, got[name].p50_ms), (0.99, got[name].p99_ms)):
            below, upto = sum(x < value for x in own), sum(x <= value for x in own)
            assert below - 1 <= share * len(own) + 0.01 * len(own) and upto + 1 >= share * len(own) - 0.01 * len(own)


@pytest.mark.parametrize("folder", ["sf001", "odd", "empty"])
def test_trade_matches_sql(spark, request, folder):
    """Revenues are sums of fractions, so their last digits depend on the order of rows."""
    tables = request.getfixturevalue(folder)
    got = sorted(spark_rows(commerce.trade_between_nations(spark, tables)), key=str)
    want = sorted(duck_rows(commerce.TRADE_SQL, tables), key=str)
    assert [r[:4] for r in got] == [r[:4] for r in want]
    assert [r[4] for r in got] == pytest.approx([r[4] for r in want])


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [text.word_count_batch, events.json_event_window_counts,
                                 logs.log_level_window_counts, words.word_sessions,
                                 records.records_in_ledger_ranges, people.people_upper_names],
                         ids=lambda f: f.__name__)
def test_builtin_jobs_stay_in_the_jvm(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scan_prunes_columns(spark, sf001):
    df = tuples.sum_f2(spark, sf001)
    assert "ReadSchema: struct<f2:int>" in df._jdf.queryExecution().executedPlan().toString()


def test_lateness_window_is_partitioned(spark, sf001):
    plan = plan_text(events.json_event_window_counts(spark, sf001))
    assert "Window [max(event_time" in plan or "Window" in plan
    windows_over_all = [ln for ln in plan.splitlines() if "Window" in ln and "[_b" not in ln
                        and "_b#" not in ln and "event_time" in ln]
    assert windows_over_all == []
