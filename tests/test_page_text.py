"""Page text is joined to the pages that are written; the steps before work without it."""

from datetime import timedelta

import pytest

from crawlbase.operators.ingest import ingest_records
from crawlbase.operators.timeline import replay
from crawlbase.sources.tables import read_failures, read_records, read_snapshot
from tests.conftest import data_root


def ingest(spark, path):
    return ingest_records(read_snapshot(spark, path), read_records(spark, f"{path}/crawl_records.parquet"))


def replayed(spark, path):
    return replay(read_snapshot(spark, path), read_records(spark, f"{path}/crawl_records.parquet"),
                  read_failures(spark, f"{path}/failure_reports.parquet"))


@pytest.mark.parametrize("change", [ingest, replayed])
def test_checkpoints_hold_no_page_text(spark, monkeypatch, change):
    kind, columns = type(spark.range(1)), []
    checkpoint = kind.checkpoint

    def noted(rows, *args, **kwargs):
        columns.append(set(rows.columns))
        return checkpoint(rows, *args, **kwargs)

    monkeypatch.setattr(kind, "checkpoint", noted)
    assert "content" in change(spark, f"{data_root()}/sf0.001").pages.columns
    assert columns and not [names for names in columns if "content" in names]
