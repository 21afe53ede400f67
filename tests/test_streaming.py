"""Streams equal the batch refresh after several micro-batches and a restart."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from authlytics.operators import serving
from authlytics.sources.schemas import EVENT_FIELDS, RAW_SCHEMA
from authlytics.streaming import curated as SC
from authlytics.streaming import serving as SS

AS_OF = "2026-03-02 00:00:00"


def chunks(df, order_col: str, n: int) -> list:
    """Split rows into ``n`` consecutive slices of ``order_col`` (small test data only)."""
    ranked = df.withColumn("_slice", F.ntile(n).over(Window.orderBy(order_col))).persist()
    return [ranked.filter(F.col("_slice") == i + 1).drop("_slice") for i in range(n)]


def append_files(parts, folder: str) -> None:
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(folder)


def rows(df, cols=None):
    return sorted(map(tuple, (df.select(*cols) if cols else df).collect()), key=repr)


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return spark.read.schema(RAW_SCHEMA).parquet(f"{data_root}/sf0.01/auth_raw.parquet")


@pytest.fixture(scope="module")
def raw_parts(raw):
    return chunks(raw, "ingested_at", 4)


def test_refresh_before_any_batch_publishes_empty_tables(spark, tmp_path):
    rollups = SC.RollupRefresher(spark, str(tmp_path / "rollups"))
    rollups.refresh(AS_OF)
    assert rollups.table("daily").count() == 0 and rollups.table("hourly").count() == 0
    servings = SS.ServingRefresher(spark, str(tmp_path / "serving"))
    servings.refresh(AS_OF)
    assert servings.table("minute_metrics").count() == 0 and servings.table("event_search").count() == 0


def test_an_idle_stream_refreshes_many_times(spark, tmp_path):
    served = SS.ServingRefresher(spark, str(tmp_path / "serving"))
    names = [served.refresh(dt.datetime(2026, 3, 2, 0, i)) for i in range(15)]
    assert names == sorted(set(names)) and len({len(n) for n in names}) == 1
