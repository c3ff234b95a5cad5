"""Stream jobs equal their batch forms, across several micro-batches and a
restart from the checkpoint."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import GroupedData

from oracle import assert_same, duck
from rillet.plans import events, feeds, scores, text_lines
from rillet.streaming import jobs


@pytest.fixture(scope="module")
def split_dir(tmp_path_factory, odd_dir):
    """The dirty tables with those that streams read split into three files each,
    in stored order, so some records arrive in a later file than their successors."""
    out = tmp_path_factory.mktemp("split")
    for name in ("text_lines", "score_records", "feed_words", "events"):
        table = pq.read_table(os.path.join(odd_dir, f"{name}.parquet"))
        folder = out / f"{name}.parquet"
        folder.mkdir()
        n = table.num_rows
        for i, (a, b) in enumerate([(0, n // 3), (n // 3, 2 * n // 3), (2 * n // 3, n)]):
            pq.write_table(table.slice(a, b - a), folder / f"part-{i}.parquet")
    shutil.copy(os.path.join(odd_dir, "channels.parquet"), out / "channels.parquet")
    return str(out)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_running_word_count_stream_equals_batch(spark, split_dir, tmp_path):
    out = str(tmp_path / "wc")
    streamed = rows(jobs.socket_word_count(spark, split_dir, out_dir=out, files_per_batch=1))
    assert streamed == rows(text_lines.word_running_counts(spark, split_dir))
    again = rows(jobs.socket_word_count(spark, split_dir, out_dir=out, files_per_batch=1))
    assert again == streamed


def test_running_word_count_reads_ingested_lines_once(spark, split_dir, tmp_path, monkeypatch):
    """The words are counted and numbered from one scan and one shuffle of the lines."""
    counted, publish = [], jobs.publish
    monkeypatch.setattr(jobs, "publish", lambda result, path: counted.append(result) or publish(result, path))
    got = jobs.socket_word_count(spark, split_dir, out_dir=str(tmp_path / "job"), files_per_batch=1)
    assert rows(got) == rows(counted[0])
    plan = counted[0]._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 1 and plan.count("ReusedExchange") == 1


def test_stream_replays_in_several_batches(spark, split_dir, tmp_path):
    out = str(tmp_path / "batches")
    jobs.stream_word_totals(spark, split_dir, out_dir=out, files_per_batch=1)
    batches = {r.batch_id for r in spark.read.parquet(f"{out}/totals").select("batch_id").distinct().collect()}
    assert batches == {0, 1, 2}


def test_word_totals_stream_equals_batch(spark, split_dir, tmp_path):
    out = str(tmp_path / "totals")
    assert rows(jobs.stream_word_totals(spark, split_dir, out_dir=out, files_per_batch=1)) == \
        rows(text_lines.word_totals(spark, split_dir))
    assert rows(jobs.stream_word_totals(spark, split_dir, out_dir=out, files_per_batch=1)) == \
        rows(text_lines.word_totals(spark, split_dir))


@pytest.mark.parametrize("stream,batch", [
    (jobs.word_count_text_export, text_lines.running_counts_text_export),
    (jobs.stream_rolling_score_sum, scores.rolling_score_sum),
    (jobs.count_window_reduce, scores.count_window_reduce),
    (jobs.count_window_all_reduce, scores.count_window_all_reduce),
    (jobs.count_window_aggregate, scores.count_window_aggregate),
    (jobs.count_window_process, scores.count_window_process),
    (jobs.session_join, feeds.session_join),
    (jobs.session_cogroup, feeds.session_cogroup),
    (jobs.connect_first_seen, feeds.connect_first_seen),
    (jobs.purchase_last_click, events.purchase_last_click),
], ids=lambda f: f.__name__)
def test_streams_with_late_files_equal_batch(spark, split_dir, tmp_path, stream, batch):
    expected = sorted(map(repr, batch(spark, split_dir).collect()))
    for files in (1, 2):  # the second run resumes and finds nothing new
        got = stream(spark, split_dir, out_dir=str(tmp_path / "out"), files_per_batch=files)
        assert sorted(map(repr, got.collect())) == expected


def test_callback_sink_gets_every_running_count_once(spark, split_dir, tmp_path):
    source, out = tmp_path / "source", str(tmp_path / "out")
    lines = source / "text_lines.parquet"
    lines.mkdir(parents=True)
    for parts in ([1], [0, 2], []):  # the second run finds earlier lines, the third nothing new
        for part in parts:
            shutil.copy(f"{split_dir}/text_lines.parquet/part-{part}.parquet", lines)
        got = jobs.word_count_callback_sink(spark, str(source), out_dir=out)
        expected = text_lines.word_running_counts(spark, str(source))
        assert rows(got.select("word", "running_count")) == rows(expected.select("word", "running_count"))


def test_callback_sink_counts_hold_no_word_in_one_python_task(spark, sf_small, tmp_path, monkeypatch):
    def refuse(*args, **kwargs):
        raise AssertionError("all rows of a word would be gathered in one frame")
    monkeypatch.setattr(GroupedData, "applyInPandasWithState", refuse)
    got = jobs.word_count_callback_sink(spark, sf_small, out_dir=str(tmp_path / "out"))
    assert got.count() == text_lines.word_running_counts(spark, sf_small).count()


def test_running_counts_go_on_in_later_batches(spark, tmp_path):
    from rillet.sources.tables import stream_table
    from rillet.streaming.state import running_count_stream
    source, out = tmp_path / "words.parquet", str(tmp_path / "out")
    for batch in ([(1, "a"), (2, None), (3, "a")], [(4, "b"), (5, "a"), (6, None)], [(7, "b")]):
        spark.createDataFrame(batch, "seq long, word string").coalesce(1).write.mode("append").parquet(str(source))
        jobs.run_until_caught_up(running_count_stream(
            stream_table(spark, str(tmp_path), "words"), "word", ["seq"], out))
    got = spark.read.parquet(f"{out}/result").select("seq", "word", "running_count").orderBy("seq").collect()
    assert list(map(tuple, got)) == [(1, "a", 1), (2, None, 1), (3, "a", 2), (4, "b", 1), (5, "a", 3), (6, None, 2),
                                     (7, "b", 2)]


def test_counter_words_cost_no_python_call_each(spark, tmp_path, monkeypatch):
    def refuse(*args, **kwargs):
        raise AssertionError("a function would be called for every word")
    monkeypatch.setattr(GroupedData, "applyInPandasWithState", refuse)
    for n in (0, 30):
        data = tmp_path / str(n)
        spark.range(n).selectExpr("id as seq").write.parquet(str(data / "stamped_records.parquet"))
        got = jobs.counter_word_count(spark, str(data), out_dir=str(tmp_path / f"out{n}"))
        assert rows(got) == sorted((str(k), 1) for k in range(n))


def test_lines_are_ingested_once(spark, odd_dir, tmp_path):
    for _ in range(2):
        lines = jobs.ingest_lines_once(spark, odd_dir, out_dir=str(tmp_path / "once"))
        assert_same(lines, duck(odd_dir), text_lines.LINES_ONCE_SQL)
        received = sum(spark.read.parquet(f"{odd_dir}/text_batch_{n}.parquet").count() for n in (1, 2, 3))
        assert lines.count() + spark.read.parquet(str(tmp_path / "once/redelivered")).count() == received


def test_event_time_session_join_equals_batch_on_one_file(spark, odd_dir, tmp_path):
    got = jobs.stream_session_join_event_time(spark, odd_dir, out_dir=str(tmp_path / "sj"))
    assert rows(got) == rows(feeds.session_join(spark, odd_dir))


def test_a_stream_cut_short_is_an_error(spark, sf_small, tmp_path):
    from rillet.sources.tables import stream_table
    from rillet.streaming.jobs import run_until_caught_up
    writer = stream_table(spark, sf_small, "text_lines").writeStream.format("parquet").option(
        "path", str(tmp_path / "out")).option("checkpointLocation", str(tmp_path / "state"))
    with pytest.raises(TimeoutError):
        run_until_caught_up(writer, timeout=0.001)


def test_streams_read_folder_tables_by_uri(spark, sf_small, tmp_path):
    from rillet.sources.tables import read_table, stream_table
    read_table(spark, sf_small, "channels").write.parquet(str(tmp_path / "channels.parquet"))
    assert stream_table(spark, f"file://{tmp_path}", "channels").schema
    from rillet.streaming.jobs import run_until_caught_up
    run_until_caught_up(stream_table(spark, f"file://{tmp_path}", "channels").writeStream.format(
        "parquet").option("path", str(tmp_path / "out")).option("checkpointLocation", str(tmp_path / "state")))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 40
