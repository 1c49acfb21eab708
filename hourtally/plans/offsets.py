"""Offset queries: ranges read, resume points, lag and commits for the dashboard group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourtally.operators import offsets as O
from hourtally.plans import transactions as T
from hourtally.plans.transaction_job import DASHBOARD_GROUP, JobTarget, run_transaction_batch
from hourtally.session import apply_job_conf, new_run_dir
from hourtally.sources.offsets import normalize_offsets, read_snapshot
from hourtally.sources.tables import read_table


def _topic(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_job_conf(spark)
    return read_table(spark, data_dir, "request_messages").select("topic", "partition", "offset")


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_offsets(read_table(spark, data_dir, "stored_offsets"))


def offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.offset_ranges(_topic(spark, data_dir))


def resume_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    bounds = O.partition_bounds(_topic(spark, data_dir))
    return O.resume_offsets(bounds, _stored(spark, data_dir), DASHBOARD_GROUP)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    bounds = O.partition_bounds(_topic(spark, data_dir))
    return O.consumer_lag(bounds, _stored(spark, data_dir), DASHBOARD_GROUP)


def offset_commit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the whole topic as one batch; its offsets are written after its data."""
    target = JobTarget(new_run_dir(spark, "offset_commit"))
    run_transaction_batch(T.messages(spark, data_dir), 0, target, _stored(spark, data_dir))
    return read_snapshot(spark, target.offsets, target.stream_id, 0)


def record_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that the dashboard group has lost, as ranges of offsets."""
    return O.lost_records(_topic(spark, data_dir), _stored(spark, data_dir), DASHBOARD_GROUP)


# Reference SQL (DuckDB, tables registered as views) for the offset queries.
RECORD_LOSS_SQL = """
WITH steps AS (SELECT topic, "partition", "offset" AS here,
                      lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS before
               FROM request_messages),
     firsts AS (SELECT topic, "partition", min("offset") AS first FROM request_messages GROUP BY ALL),
     stored AS (SELECT topic, partitionid AS "partition", min("offset") AS next
                FROM stored_offsets WHERE groupid = 'txn-dashboard' GROUP BY ALL)
SELECT topic, "partition", before + 1 AS from_offset, here AS until_offset, here - before - 1 AS lost, 'missing' AS cause
FROM steps WHERE here - before > 1
UNION ALL
SELECT topic, "partition", next, first, first - next, 'expired' FROM firsts JOIN stored USING (topic, "partition") WHERE next < first
"""

OFFSET_RANGES_SQL = """
SELECT topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset,
       count(*) AS records
FROM request_messages GROUP BY topic, "partition"
"""

_RESUME_CTE = """
WITH b AS (SELECT topic, "partition", min("offset") AS earliest, max("offset") + 1 AS end_offset
           FROM request_messages GROUP BY topic, "partition"),
     s AS (SELECT topic, partitionid AS "partition", min("offset") AS stored
           FROM stored_offsets WHERE groupid = 'txn-dashboard' GROUP BY topic, partitionid),
     r AS (SELECT b.topic, b."partition", b.end_offset,
                  CASE WHEN s.stored IS NOT NULL AND s.stored >= b.earliest THEN s.stored ELSE b.earliest END
                    AS start_offset,
                  CASE WHEN s.stored IS NOT NULL AND s.stored >= b.earliest THEN 'stored' ELSE 'earliest' END
                    AS source
           FROM b LEFT JOIN s ON s.topic = b.topic AND s."partition" = b."partition")
"""

RESUME_OFFSETS_SQL = _RESUME_CTE + """
SELECT topic, "partition", start_offset, source FROM r
"""

CONSUMER_LAG_SQL = _RESUME_CTE + """
SELECT topic, "partition", end_offset, start_offset, source, end_offset - start_offset AS lag FROM r
"""

OFFSET_COMMIT_SQL = """
WITH r AS (SELECT topic, "partition" AS partitionid, max("offset") + 1 AS next_offset
           FROM request_messages GROUP BY topic, "partition")
SELECT groupid, topic, partitionid, "offset" FROM stored_offsets s
WHERE NOT (groupid = 'txn-dashboard'
           AND EXISTS (SELECT 1 FROM r WHERE r.topic = s.topic AND r.partitionid = s.partitionid))
UNION ALL
SELECT 'txn-dashboard' AS groupid, topic, CAST(partitionid AS INTEGER) AS partitionid, next_offset AS "offset" FROM r
"""
