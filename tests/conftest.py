import datetime as dt
import os

import pytest
from pyspark.sql import SparkSession

from authlytics.sources.schemas import RAW_SCHEMA


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("authlytics-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


DEFAULTS = dict(
    env="prod", event_ts=None, event_id=None, payment_id="PAY-0000000000AA", merchant_id="M0001",
    merchant_name="Merchant 01", region="NA", country="US", card_brand="VISA", issuer_bin="411111",
    payment_method="CREDIT", amount="10.00", currency="USD", auth_status="APPROVED", decline_code=None,
    auth_latency_ms=100, source_topic="payments.auth", source_partition=0, source_offset=None, headers=None,
    payload=None, ingested_at=None,
)


def raw_rows(spark, rows: list[dict]):
    """Build a raw table from partial rows; timestamps are 'YYYY-MM-DD HH:MM:SS' text."""
    import decimal
    out = []
    for i, r in enumerate(rows):
        row = {**DEFAULTS, "source_offset": i, **r}
        for c in ("event_ts", "ingested_at"):
            if isinstance(row[c], str):
                row[c] = ts(row[c])
        if row["amount"] is not None:
            row["amount"] = decimal.Decimal(str(row["amount"]))
        out.append(tuple(row[f.name] for f in RAW_SCHEMA.fields))
    return spark.createDataFrame(out, RAW_SCHEMA)
