"""Each query against its expected-result SQL, on the dirty copy of the tables
(nulls, repeated rows, repeated keys) and on the smallest scale."""

import os

import pytest

from oracle import assert_same, duck
from rillet.plans import documents, events, feeds, ranges, scores, search, stamped, text_lines
from rillet.streaming import event_sessions, jobs

PAIRS = [
    (text_lines.token_pairs, text_lines.TOKEN_PAIRS_SQL),
    (text_lines.word_totals, text_lines.WORD_TOTALS_SQL),
    (text_lines.word_totals_by_channel, text_lines.WORD_TOTALS_BY_CHANNEL_SQL),
    (text_lines.word_running_counts, text_lines.WORD_RUNNING_COUNTS_SQL),
    (text_lines.repeated_words, text_lines.REPEATED_WORDS_SQL),
    (text_lines.first_word_occurrences, text_lines.FIRST_WORD_OCCURRENCES_SQL),
    (text_lines.channel_activity, text_lines.CHANNEL_ACTIVITY_SQL),
    (text_lines.word_totals_text_export, text_lines.WORD_TOTALS_TEXT_EXPORT_SQL),
    (text_lines.running_counts_text_export, text_lines.RUNNING_COUNTS_TEXT_EXPORT_SQL),
    (text_lines.route_lines_by_channel_slot, text_lines.ROUTE_LINES_BY_CHANNEL_SLOT_SQL),
    (text_lines.word_pair_totals, text_lines.WORD_PAIR_TOTALS_SQL),
    (text_lines.daily_trending_words, text_lines.DAILY_TRENDING_WORDS_SQL),
    (events.purchase_last_click, events.PURCHASE_LAST_CLICK_SQL),
    (jobs.token_pairs, text_lines.TOKEN_PAIRS_SQL),
    (jobs.score_daily_ledger, scores.SCORE_DAILY_LEDGER_SQL),
    (scores.score_streaks, scores.SCORE_STREAKS_SQL),
    (jobs.word_alerts, text_lines.WORD_ALERTS_SQL),
    (jobs.stamped_hourly_counts, stamped.STAMPED_HOURLY_COUNTS_SQL),
    (jobs.count_windows_over_batches, scores.WINDOWS_OVER_BATCHES_SQL),
    (documents.document_lines, documents.DOCUMENT_LINES_SQL),
    (documents.word_count_documents, documents.WORD_COUNT_DOCUMENTS_SQL),
    (documents.document_word_running_count, documents.DOCUMENT_WORD_RUNNING_COUNT_SQL),
    (scores.rolling_score_sum, scores.ROLLING_SCORE_SUM_SQL),
    (scores.keyed_max_by_job, scores.KEYED_MAX_BY_SQL),
    (scores.score_running_stats, scores.SCORE_RUNNING_STATS_SQL),
    (scores.reduce_fold_scores, scores.REDUCE_FOLD_SQL),
    (scores.rolling_final_per_key, scores.ROLLING_FINAL_PER_KEY_SQL),
    (scores.ordered_scan_scores, scores.ORDERED_SCAN_SCORES_SQL),
    (scores.count_window_reduce, scores.COUNT_WINDOW_REDUCE_SQL),
    (scores.count_window_all_reduce, scores.COUNT_WINDOW_ALL_REDUCE_SQL),
    (scores.count_window_aggregate, scores.COUNT_WINDOW_AGGREGATE_SQL),
    (scores.count_window_process, scores.COUNT_WINDOW_PROCESS_SQL),
    (scores.count_window_assign, scores.COUNT_WINDOW_ASSIGN_SQL),
    (scores.accumulator_merge, scores.ACCUMULATOR_MERGE_SQL),
    (feeds.session_assign, feeds.SESSION_ASSIGN_SQL),
    (feeds.feed_session_summary, feeds.FEED_SESSION_SUMMARY_SQL),
    (feeds.feed_unmatched_sessions, feeds.FEED_UNMATCHED_SESSIONS_SQL),
    (feeds.session_join, feeds.SESSION_JOIN_SQL),
    (feeds.session_join_each, feeds.SESSION_JOIN_EACH_SQL),
    (feeds.session_cogroup, feeds.SESSION_COGROUP_SQL),
    (feeds.feed_reconcile, feeds.FEED_RECONCILE_SQL),
    (feeds.session_early_fire, feeds.SESSION_EARLY_FIRE_SQL),
    (feeds.connect_first_seen, feeds.CONNECT_FIRST_SEEN_SQL),
    (events.click_purchase_session_join, events.CLICK_PURCHASE_SESSION_JOIN_SQL),
    (events.click_purchase_session_cogroup, events.CLICK_PURCHASE_SESSION_COGROUP_SQL),
    (events.rolling_max_by_events, events.ROLLING_MAX_BY_EVENTS_SQL),
    (events.count_window_reduce_events, events.COUNT_WINDOW_REDUCE_EVENTS_SQL),
    (events.count_window_all_reduce_purchases, events.COUNT_WINDOW_ALL_REDUCE_PURCHASES_SQL),
    (ranges.split_select, ranges.SPLIT_SELECT_SQL),
    (ranges.split_select_multi_route, ranges.SPLIT_SELECT_MULTI_ROUTE_SQL),
    (ranges.iterate_countdown, ranges.ITERATE_COUNTDOWN_SQL),
    (ranges.iterate_countdown_part_sizes, ranges.ITERATE_COUNTDOWN_PART_SIZES_SQL),
    (ranges.connect_map_numbers_lines, ranges.CONNECT_MAP_NUMBERS_LINES_SQL),
    (stamped.stamped_event_times, stamped.STAMPED_EVENT_TIMES_SQL),
    (stamped.stamped_payload_quarantine, stamped.STAMPED_PAYLOAD_QUARANTINE_SQL),
    (stamped.stamped_token_totals, stamped.STAMPED_TOKEN_TOTALS_SQL),
    (stamped.punctuated_watermark_global_audit, stamped.PUNCTUATED_WATERMARK_GLOBAL_AUDIT_SQL),
    (stamped.stamped_lateness_summary, stamped.STAMPED_LATENESS_SUMMARY_SQL),
    (stamped.punctuated_watermark_word_count, stamped.PUNCTUATED_WATERMARK_WORD_COUNT_SQL),
    (stamped.periodic_watermark_word_count, stamped.PERIODIC_WATERMARK_WORD_COUNT_SQL),
    (stamped.source_watermark_word_count, stamped.SOURCE_WATERMARK_WORD_COUNT_SQL),
    (stamped.counter_gap_audit, stamped.COUNTER_GAPS_SQL),
    (search.text_search_index, search.SEARCH_INDEX_SQL),
    (event_sessions.word_event_sessions, event_sessions.WORD_EVENT_SESSIONS_SQL),
]

DIRS = ["odd", "sf0.001"]


@pytest.fixture(scope="module", params=DIRS)
def data(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duck(path)


@pytest.mark.parametrize("fn,sql", PAIRS, ids=[f.__name__ for f, _ in PAIRS])
def test_matches_expected_sql(spark, data, fn, sql):
    path, con = data
    assert_same(fn(spark, path), con, sql)


def test_approx_distinct_within_bound(spark, odd_dir):
    con = duck(odd_dir)
    exact = dict(con.execute(
        f"SELECT channel, count(DISTINCT word) FROM ({text_lines.LINE_TOKENS_SQL}) GROUP BY channel").fetchall())
    for r in text_lines.approx_distinct_words_by_channel(spark, odd_dir).collect():
        assert abs(r.distinct_words_est - exact[r.channel]) <= 0.05 * exact[r.channel]


def test_approx_top_words_within_bound(spark, odd_dir):
    con = duck(odd_dir)
    counts = dict(con.execute(text_lines.WORD_TOTALS_SQL).fetchall())
    total = sum(counts.values())
    e = total / 2000
    ranked = sorted(counts.values(), reverse=True)
    c_k = ranked[min(99, len(ranked) - 1)]
    got = {r.word: r.est_count for r in text_lines.approx_top_words(spark, odd_dir).collect()}
    assert len(got) <= 100
    assert all(abs(est - counts[w]) <= e and counts[w] >= c_k - 2 * e for w, est in got.items())
    assert all(w in got for w, c in counts.items() if c > c_k + 2 * e)
