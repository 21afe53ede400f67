"""Landing settlement records and reconciling them with the authorizations.

The ``*_SQL`` constants state the same results in DuckDB SQL over the given tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlytics import DEFAULT_AS_OF
from authlytics.operators import settlement
from authlytics.plans import sql as Q
from authlytics.plans.common import raw_table, route_table, settlement_records
from authlytics.session import work_root
from authlytics.sources import messages as MS
from authlytics.sources.publish import new_version
from authlytics.sources.schemas import SETTLEMENT_FIELDS
from authlytics.sources.tables import EVENT_DATE, INGEST_BATCH, land_batch, read_landed, table_path
from authlytics.streaming.ingest import landing_paths


def settlement_ingest(spark: SparkSession, data_dir: str, landing_root: str | None = None,
                      label: str | None = None) -> DataFrame:
    """Land every valid settlement record in the table its topic's route names; quarantine the others.

    Tables lie under ``landing_root``, by default ``<spark.checkpoint.dir>/landing``.
    Without a route nothing lands, and all records are set aside whole in
    ``unrouted_settlements``.  Running again under the same ``label`` replaces
    what the earlier run wrote.  Returns the rows that this run landed.
    """
    root = landing_root or f"{work_root(spark)}/landing"
    label = label or f"settlements-{new_version()}"
    records = settlement_records(spark, data_dir)
    parsed = MS.parse(records, SETTLEMENT_FIELDS)
    route = route_table(spark, data_dir).filter(
        (F.col("topic") == MS.SETTLEMENT_TOPIC) & F.col("target_table").isNotNull()).first()
    rows = settlement.valid_settlements(parsed).select(
        "*", F.lit(route and route.target_table).cast("string").alias("target_table"),
        F.current_timestamp().cast("timestamp_ntz").alias("ingested_at"))
    if route is None:
        land_batch(records, table_path(root, "unrouted_settlements"), label)
        return rows.limit(0)
    land_batch(MS.quarantined_rows(parsed), landing_paths(root)["quarantine"], label)
    target = table_path(root, route.target_table)
    if not land_batch(rows.withColumn(EVENT_DATE, F.to_date("settled_at")), target, label, ["settled_at"]):
        return rows.limit(0)
    return read_landed(spark, target).filter(F.col(INGEST_BATCH) == label).select(*rows.columns)


VALID_SETTLEMENTS_SQL = r"""
SELECT settlement_id, payment_id, merchant_id, CAST(cents AS DECIMAL(12,2)) AS amount, currency, settled_at,
  topic AS source_topic, "partition" AS source_partition, "offset" AS source_offset
FROM (
  SELECT topic, "partition", "offset", j->>'$.settlement_id' AS settlement_id, j->>'$.payment_id' AS payment_id,
    j->>'$.merchant_id' AS merchant_id, j->>'$.currency' AS currency,
    TRY_CAST(round(TRY_CAST(j->>'$.amount' AS DECIMAL(38,18)), 2) AS DECIMAL(12,2)) AS cents,
    CASE WHEN regexp_matches(j->>'$.settled_at', '^\d{4}-\d\d-\d\d[T ]\d\d:\d\d.*(Z|[+-]\d\d(:?\d\d)?)$')
         THEN TRY_CAST(j->>'$.settled_at' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS settled_at
  FROM (SELECT *, CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j
        FROM (SELECT * FROM settlement_messages UNION ALL SELECT * FROM auth_messages)
        WHERE topic = 'payments.settlement')
  WHERE json_type(j) = 'OBJECT')
WHERE length(settlement_id) <= 64 AND length(payment_id) <= 64 AND length(merchant_id) <= 32
  AND length(currency) <= 4 AND cents IS NOT NULL AND settled_at IS NOT NULL"""


def settlement_reconciliation(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                              grace_hours: float = 48) -> DataFrame:
    """Authorized against settled money of every payment: unsettled, unauthorized, short, over or matched."""
    records = MS.parse(settlement_records(spark, data_dir), SETTLEMENT_FIELDS)
    return settlement.reconcile(raw_table(spark, data_dir), settlement.valid_settlements(records), as_of, grace_hours)


A = Q.ts(DEFAULT_AS_OF)
SETTLEMENT_RECONCILIATION_SQL = f"""
WITH a AS (SELECT payment_id, merchant_id, currency, sum(amount) AS authorized, max(event_ts) AS last_authorized_at
  FROM (SELECT * FROM auth_raw WHERE ingested_at <= {A} {Q.LATEST_COPY})
  WHERE auth_status = 'APPROVED' GROUP BY ALL),
s AS (SELECT payment_id, merchant_id, currency, sum(amount) AS settled, count(*) AS settlements
  FROM (SELECT * FROM ({VALID_SETTLEMENTS_SQL}) WHERE settled_at <= {A}
        QUALIFY row_number() OVER (PARTITION BY settlement_id ORDER BY source_offset DESC, source_partition DESC) = 1)
  GROUP BY ALL),
b AS (SELECT payment_id, merchant_id, currency, CAST(coalesce(authorized, 0) AS DECIMAL(22,2)) AS authorized_amount,
    CAST(coalesce(settled, 0) AS DECIMAL(22,2)) AS settled_amount, coalesce(settlements, 0) AS settlements,
    last_authorized_at
  FROM a FULL JOIN s USING (payment_id, merchant_id, currency))
SELECT *, settled_amount - authorized_amount AS difference,
  CASE WHEN last_authorized_at IS NULL THEN 'UNAUTHORIZED'
       WHEN settlements = 0 AND last_authorized_at > {A} - INTERVAL 48 HOUR THEN 'PENDING'
       WHEN settlements = 0 THEN 'UNSETTLED'
       WHEN settled_amount = authorized_amount THEN 'MATCHED'
       WHEN settled_amount < authorized_amount THEN 'SHORT' ELSE 'OVER' END AS status
FROM b"""
