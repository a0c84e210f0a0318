"""Tables of complete visits: the one that analysts query, and the log with the
visits that could be recovered from quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import fresh_dir
from ..operators.mart import visit_mart
from ..operators.quality import quarantine
from ..operators.recovery import RECOVERED_COLUMNS, recovered_visits
from ..operators.visits import POSITION, complete_visits, with_visit_id
from ..sources.storage import BatchLog, SnapshotTable, staged
from .inputs import table, visit_rows


def build_visit_mart(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Each complete visit once, with what is known about its viewer, video, device
    and place, stored by day. A repeated run writes a new version of the table."""
    names = ("visitors", "video", "device", "locations")
    mart = visit_mart(with_visit_id(visit_rows(spark, tables_dir)), *(table(spark, tables_dir, name) for name in names))
    stored = SnapshotTable(spark, root or fresh_dir(spark, "visit_mart"), partition_by=["day"])
    # Few files a day, several for a day with very many visits.
    stored.write(mart.hint("rebalance", "day"))
    return stored.read().withColumn("day", F.col("day").cast("date")).select(*mart.columns)


def recover_quarantined_visits(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Visits from quarantined records whose meaning is plain, such as ids in quotes
    or several events in one message.

    They join the complete visits in the log under ``root``; the other records stay
    in quarantine there, with their reason. A repeated run adds only what is new.
    """
    root = root or fresh_dir(spark, "recovered_visits")
    quarantined = staged(quarantine(table(spark, tables_dir, "visit_messages")), "quarantine")
    recovered = staged(recovered_visits(quarantined), "recovered")
    complete = with_visit_id(complete_visits(visit_rows(spark, tables_dir))).withColumn("element", F.lit(0))
    visits = complete.select(*RECOVERED_COLUMNS, F.lit(False).alias("recovered")).unionByName(
        recovered.withColumn("recovered", F.lit(True))
    )
    log = BatchLog(spark, f"{root}/visit_log")
    logged = log.committed_batches()
    if logged:
        visits = visits.join(log.read().select(*POSITION, "element"), [*POSITION, "element"], "left_anti")
    log.append(visits, len(logged))
    SnapshotTable(spark, f"{root}/quarantine").write(quarantined.join(recovered, list(POSITION), "left_anti"))
    return log.read().where("recovered").select(*RECOVERED_COLUMNS)
