"""The work log: one row per stage of a run, in stage order (seq)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORK_KEY = ["uuid", "seq"]


def distinct_stages(work: DataFrame) -> DataFrame:
    return work.dropDuplicates(WORK_KEY)


def stage_durations(work: DataFrame) -> DataFrame:
    w = distinct_stages(work)
    secs = F.when(F.col("ended_at").isNotNull(),
                  (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(1e6))
    return (w.groupBy("stage")
            .agg(F.count(F.lit(1)).alias("n_runs"),
                 F.count(F.when(~F.coalesce(F.col("signal") == "working", F.lit(False)), 1)).alias("n_failed"),
                 F.count(F.when(F.col("ended_at").isNull(), 1)).alias("n_open"),
                 F.avg(secs).alias("mean_seconds"), F.max(secs).alias("max_seconds")))


def lineage_chain(work: DataFrame) -> DataFrame:
    """Each stage linked to its neighbours; the last stage also generates every earlier output."""
    w = distinct_stages(work)
    order = Window.partitionBy("uuid").orderBy("seq")
    whole = Window.partitionBy("uuid")
    linked = (w.withColumn("prev_stage", F.lag("stage").over(order))
              .withColumn("next_stage", F.lead("stage").over(order))
              .withColumn("derived_from", F.try_element_at(F.lag("outputs").over(order), F.lit(1)))
              .withColumn("is_last", F.col("seq") == F.max("seq").over(whole))
              .withColumn("all_outputs", F.flatten(F.collect_list("outputs").over(whole))))
    generated = F.array_sort(F.array_distinct(
        F.when(F.col("is_last"), F.col("all_outputs")).otherwise(F.col("outputs"))))
    return linked.select("uuid", "seq", "stage", "prev_stage", "next_stage", "derived_from", "is_last",
                         generated.alias("generated"))


def append_work(work: DataFrame, stage: str = "compose", signal: str = "working") -> DataFrame:
    """Adds one entry per run after its last stage: inputs are the last stage's outputs."""
    last = (work.groupBy("uuid")
            .agg(F.max_by(F.struct("seq", "outputs"), "seq").alias("l"),
                 F.max("started_at").alias("latest_start")))
    now = F.greatest(F.current_timestamp(), F.col("latest_start"))
    new = last.select("uuid", (F.col("l.seq") + 1).cast("int").alias("seq"), F.lit(stage).alias("stage"),
                      F.lit(signal).alias("signal"), now.alias("invoked_at"), now.alias("started_at"),
                      now.alias("ended_at"), F.col("l.outputs").alias("inputs"),
                      F.array(F.lit(f"stage_{stage}_output")).alias("outputs"))
    cols = ["uuid", "seq", "stage", "signal", "invoked_at", "started_at", "ended_at", "inputs", "outputs"]
    return work.select(*cols).unionByName(new.select(*cols))
