"""Model registry state derived from the append-only stage log.

A version's current stage is the stage of its last valid event, unless a later
event of the same model moved another version into that stage with
``archive_existing`` set, which archives it. That later event is found with an
as-of lookup per (model, stage): the log's events and the versions' last events
are unioned and the first archiving event after each version's last event is
read with a running window over that (model, stage) partition, newest event first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Registry stages, exactly as stored.
VALID_STAGES = ("None", "Staging", "Production", "Archived")
ARCHIVING_STAGES = ("Staging", "Production")


def _valid(events: DataFrame) -> DataFrame:
    return events.where(F.col("stage").isin(*VALID_STAGES))


def version_stages(events: DataFrame) -> DataFrame:
    """Current stage per (model_name, version), with the time it was set and rejected-event counts."""
    valid = _valid(events)
    rejected = events.where(~F.col("stage").isin(*VALID_STAGES)).groupBy("model_name", "version").agg(
        F.count(F.lit(1)).alias("rejected_events")
    )
    order = F.struct("event_time", "event_id")
    last = valid.groupBy("model_name", "version").agg(
        F.min_by("run_id", order).alias("run_id"),
        F.max_by(F.struct("stage", "event_time", "event_id"), order).alias("_last"),
    ).select("model_name", "version", "run_id", F.col("_last.stage").alias("stage"),
             F.col("_last.event_time").alias("event_time"), F.col("_last.event_id").alias("event_id"))
    arch = valid.where(F.col("stage").isin(*ARCHIVING_STAGES) & F.coalesce(F.col("archive_existing"), F.lit(False)))
    # kind 0 = archiving event, 1 = a version's last event; at the same position the archiving row comes first
    u = arch.select("model_name", "stage", "event_time", "event_id", F.lit(0).alias("kind"),
                    F.lit(None).cast("int").alias("version"), F.col("event_time").alias("arch_time")).unionByName(
        last.where(F.col("stage").isin(*ARCHIVING_STAGES)).select(
            "model_name", "stage", "event_time", "event_id", F.lit(1).alias("kind"), "version",
            F.lit(None).cast("timestamp").alias("arch_time"))
    )
    # newest first, so that "the first one after" is a running value and each row is visited once
    w = Window.partitionBy("model_name", "stage").orderBy(
        F.desc("event_time"), F.desc("event_id"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, -1)
    archived = u.withColumn("archived_at", F.last("arch_time", ignorenulls=True).over(w)).where(
        (F.col("kind") == 1) & F.col("archived_at").isNotNull()
    ).select("model_name", "version", "archived_at")
    out = last.join(archived, ["model_name", "version"], "left").join(rejected, ["model_name", "version"], "left")
    return out.select(
        "model_name", "version", "run_id",
        F.when(F.col("archived_at").isNotNull(), F.lit("Archived")).otherwise(F.col("stage")).alias("stage"),
        F.coalesce("archived_at", "event_time").alias("stage_since"),
        F.coalesce("rejected_events", F.lit(0)).cast("long").alias("rejected_events"),
    )


def latest_version_by_stage(events: DataFrame) -> DataFrame:
    """Per model and stage held now, the highest version in it and that version's run."""
    vs = version_stages(events)
    return vs.groupBy("model_name", "stage").agg(
        F.max("version").alias("version"), F.max_by("run_id", "version").alias("run_id")
    )


def _stage_holders(vs: DataFrame) -> DataFrame:
    return vs.groupBy("model_name").agg(
        F.max(F.when(F.col("stage") == "Production", F.col("version"))).alias("production_version"),
        F.max(F.when(F.col("stage") == "Staging", F.col("version"))).alias("staging_version"),
    )


def model_catalog(events: DataFrame) -> DataFrame:
    """Registered models: version count, latest version, Production and Staging holders, last change."""
    vs = version_stages(events)
    base = _valid(events).groupBy("model_name").agg(
        F.count_distinct("version").alias("versions"), F.max("version").alias("latest_version"),
        F.max("event_time").alias("last_change"),
    )
    return base.join(_stage_holders(vs), "model_name").select(
        "model_name", "versions", "latest_version", "production_version", "staging_version", "last_change"
    )


def by_model() -> WindowSpec:
    """The order in which the events of one job get their ids: one row for each model."""
    return Window.orderBy("model_name")


def promotion_events(promotions: DataFrame, events: DataFrame, event_time) -> DataFrame:
    """Stage-log rows that move each promoted version to Production, archiving the previous holder."""
    last_id = events.agg(F.max("event_id")).first()[0]
    start = -1 if last_id is None else int(last_id)
    runs_of = events.select("model_name", F.col("version").alias("best_version"), "run_id").dropDuplicates(
        ["model_name", "best_version"])
    chosen = promotions.where("promote").join(runs_of, ["model_name", "best_version"])
    return chosen.select(
        (F.lit(start) + F.row_number().over(by_model())).cast("long").alias("event_id"), "model_name",
        F.col("best_version").alias("version"), "run_id", F.lit("Production").alias("stage"),
        F.lit(True).alias("archive_existing"), F.lit(event_time).cast("timestamp").alias("event_time"),
    )
