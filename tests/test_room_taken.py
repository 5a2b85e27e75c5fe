"""Rows that several steps read are made once, and text isn't moved to be compared with nothing."""

import glob

import pyarrow.parquet as pq
import pytest

from crawlbase.operators import timeline
from crawlbase.operators.batches import applied_winners
from crawlbase.schema import RECORDS
from crawlbase.session import new_output_dir
from crawlbase.sources.tables import read_failures, read_records, read_snapshot, read_table, write_state
from tests.conftest import data_root


def plan(rows):
    return rows._jdf.queryExecution().optimizedPlan().toString()


def test_replay_lists_the_events_of_all_urls_once(spark, monkeypatch):
    written, write = {}, timeline.written

    def noted(rows, kind):
        written[kind] = plan(rows)
        return write(rows, kind)

    monkeypatch.setattr(timeline, "written", noted)
    path = f"{data_root()}/sf0.001"
    timeline.replay(read_snapshot(spark, path), read_records(spark, f"{path}/crawl_records.parquet"),
                    read_failures(spark, f"{path}/failure_reports.parquet"))
    # The winning records are a checkpoint, which plans show as an RDD; only one table is made from them.
    assert [kind for kind in ("url-events", "events", "lives", "new-ids") if "LogicalRDD" in written[kind]] == ["url-events"]


def test_written_states_are_compressed_well(spark):
    folder = new_output_dir(spark, "compressed")
    write_state(read_snapshot(spark, f"{data_root()}/sf0.001"), folder)
    file = glob.glob(f"{folder.removeprefix('file:')}/pages/*.parquet")[0]
    assert pq.ParquetFile(file).metadata.row_group(0).column(0).compression == "ZSTD"


@pytest.fixture
def small_broadcasts(spark):
    """Only tables of at most 10 kB are sent to all tasks, as these test tables are small themselves."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "10000")
    yield
    spark.conf.set(name, before)


def first_plan(rows):
    """The physical plan before Spark has measured anything while it runs."""
    return rows._jdf.queryExecution().sparkPlan().toString()


def replay_inputs(spark):
    path = f"{data_root()}/sf0.001"
    return (read_snapshot(spark, path), read_records(spark, f"{path}/crawl_records.parquet"),
            read_failures(spark, f"{path}/failure_reports.parquet"))


def test_replay_sends_ids_to_stored_pages_and_not_their_text(spark, small_broadcasts):
    pages = timeline.replay(*replay_inputs(spark)).pages
    kept = [line for line in first_plan(pages).splitlines() if "LeftAnti" in line and "url_id" in line]
    assert kept and "BroadcastHashJoin" in kept[0]


def test_records_are_shuffled_once_to_find_the_winners(spark):
    winners = applied_winners(replay_inputs(spark)[1])
    assert winners.count()
    assert winners._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_urls_that_records_name_are_looked_up_apart_from_links(spark):
    lives = timeline.trace_lives(*replay_inputs(spark))
    named, linked = lives.ids("url", "id"), lives.ids("url", "id", linked=True)
    fetched = lives.winners.select("url", "E")
    assert named.count() < linked.count()
    assert fetched.join(named, ["url", "E"]).count() == fetched.join(linked, ["url", "E"]).count() == fetched.count()
