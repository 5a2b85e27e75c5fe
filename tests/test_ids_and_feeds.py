"""Ids stay unique for ever, and a feed stored as a folder of part files is read whole."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crawlbase.operators.purge import cascade_delete
from crawlbase.operators.remap import RemapRefused, remap_url_ids
from crawlbase.sources.tables import read_snapshot
from tests.conftest import data_root


def test_ids_are_not_reused_after_purge_or_move(spark):
    state = read_snapshot(spark, f"{data_root()}/sf0.001")
    following = state.resolve_next_id()
    highest = state.urls.agg(F.max("id")).first()[0]
    purged = cascade_delete(state, spark.createDataFrame([(highest,)], "id long"))
    assert purged.resolve_next_id() == following
    moved = remap_url_ids(state, spark.createDataFrame([(highest, following + 5)], "old_id long, new_id long"), check=False)
    assert moved.resolve_next_id() == following + 6
    with pytest.raises(RemapRefused):
        remap_url_ids(state, spark.createDataFrame([(1, 9**9), (2, 9**9)], "old_id long, new_id long"), check=False)
