"""Single-batch ingest refusal, batch validation, the index pair and the lookup dispatcher."""

import pytest

from crawlbase.operators.batches import validate_batch
from crawlbase.operators.lookups import lookup_backlinks, lookup_urls
from crawlbase.operators.steps import BatchRefused, ingest_batch
from crawlbase.plans import common as C
from tests.conftest import data_root
from tests.test_fixtures import BATCH1, T1, batch, empty_state


def test_ingest_batch_refuses_or_quarantines(spark):
    rows = batch(spark, BATCH1 + [{"url": None, "content": "x"}], T1, 1)
    with pytest.raises(BatchRefused):
        ingest_batch(empty_state(spark), rows, T1)
    state, rejects = ingest_batch(empty_state(spark), rows, T1, on_invalid="quarantine")
    assert state.urls.count() == 0
    assert [(r.batch_pos, r.reason) for r in rejects.collect()] == [(4, "missing_url")]
    state, rejects = ingest_batch(empty_state(spark), batch(spark, BATCH1, T1, 1), T1,
                                  on_invalid="quarantine")
    assert rejects.count() == 0 and state.urls.count() == 6


def test_validate_batch_splits(spark):
    rows = batch(spark, BATCH1 + [{"url": "q", "content": None}], T1, 1)
    valid, rejected = validate_batch(rows)
    assert valid.count() == 4
    assert [r.reason for r in rejected.collect()] == ["missing_content"]


def test_lookup_dispatch(spark):
    folder = f"{data_root()}/sf0.001"
    state = C.snapshot(spark, folder)
    keys = C.failures(spark, folder)
    assert sorted(tuple(r) for r in lookup_urls(state, keys, "backlinks").collect()) == \
        sorted(tuple(r) for r in lookup_backlinks(state, keys).collect())
