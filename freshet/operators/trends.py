"""What the run history tells over time: freshness, publishing rhythms and delays, and download outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freshet.functions.ordering import with_max
from freshet.functions.periods import FRESHNESS_LABELS, NO_DATE_LABEL, OLDEST_LABEL, make_date, period_end
from freshet.functions.text import strip_ws
from freshet.operators.history import url_host

_NEVER = "9999-12-31"


def freshness_trend(history: DataFrame) -> DataFrame:
    """For every run date, the number of ``datasets`` per ``staleness_label``, as known on that day.

    A dataset's label only changes when a new observation date is recorded or
    its age passes a limit.  Each stretch under one label becomes "+1" on its
    first day and "-1" on the day after, and running sums over the days give the
    counts.  So no run date is joined with all datasets.
    """
    text = strip_ws("last_obs_date")
    known = F.when(~F.coalesce(text, F.lit("")).isin("", "not_possible"), F.struct("run_id", text.alias("text")))
    days = history.groupBy("dataset_id", "run_date").agg(F.max(known)["text"].alias("text"))
    in_order = Window.partitionBy("dataset_id").orderBy("run_date")
    days = days.withColumn("text", F.last("text", ignorenulls=True).over(in_order))
    first = F.row_number().over(in_order) == 1
    days = days.withColumn("news", first | ~F.col("text").eqNullSafe(F.lag("text").over(in_order))).where("news")
    spans = days.select("run_date", F.coalesce(F.lead("run_date").over(in_order), F.lit(_NEVER).cast("date")).alias("until"),
                        period_end("text").alias("end"))
    limits = [(None, FRESHNESS_LABELS[0][1]), *zip([days for days, _ in FRESHNESS_LABELS],
                                                   [*[name for _, name in FRESHNESS_LABELS[1:]], OLDEST_LABEL], strict=True)]
    stretches = [F.struct(F.lit(NO_DATE_LABEL).alias("label"), F.when(F.col("end").isNull(), F.col("run_date")).alias("a"),
                          F.col("until").alias("b"))]
    for i, (age, name) in enumerate(limits):
        a = F.col("run_date") if age is None else F.greatest("run_date", F.date_add("end", age))
        b = F.least("until", F.date_add("end", limits[i + 1][0])) if i + 1 < len(limits) else F.col("until")
        stretches.append(F.struct(F.lit(name).alias("label"), F.when(F.col("end").isNotNull(), a).alias("a"), b.alias("b")))
    changes = (spans.select(F.explode(F.array(*stretches)).alias("s")).select("s.*").where("a < b")
               .select("label", F.explode(F.array(F.struct(F.col("a").alias("day"), F.lit(1).alias("change")),
                                                  F.struct(F.col("b").alias("day"), F.lit(-1).alias("change")))).alias("c"))
               .select("label", "c.day", "c.change", F.lit(False).alias("run")))
    names = F.array(*[F.lit(name) for name in [NO_DATE_LABEL, *[name for _, name in limits]]])
    runs = history.select(F.explode(names).alias("label"), F.col("run_date").alias("day"), F.lit(0).alias("change"),
                          F.lit(True).alias("run"))
    # From here on one row per label and calendar day.
    by_day = changes.unionByName(runs).groupBy("label", "day").agg(F.sum("change").alias("change"), F.max("run").alias("run"))
    total = F.sum("change").over(Window.partitionBy("label").orderBy("day"))
    return (by_day.withColumn("datasets", total).where("run and datasets > 0")
            .select(F.col("day").alias("run_date"), F.col("label").alias("staleness_label"), "datasets"))


def forecast_releases(history: DataFrame, least: int = 3) -> DataFrame:
    """Each dataset's publishing rhythm and its next release, from the refresh dates that the audits recorded.

    ``gap_days`` is the exact median of the days between neighbouring releases,
    ``overdue_days`` counts from ``next_due`` to the newest run.  Datasets with
    fewer than ``least`` releases have no rhythm and are left out.
    """
    text = strip_ws("last_refresh_date")
    day = F.when(text.rlike(r"^(19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}$"),
                 make_date(*[F.substring(text, a, n).try_cast("int") for a, n in ((1, 4), (6, 2), (9, 2))]))
    releases = history.select("dataset_id", day.alias("day")).where(F.col("day").isNotNull()).distinct()
    gap = F.datediff("day", F.lag("day").over(Window.partitionBy("dataset_id").orderBy("day")))
    rhythm = (releases.withColumn("gap", gap).groupBy("dataset_id")
              .agg(F.count("*").alias("releases"), F.max("day").alias("last_release"), F.percentile("gap", 0.5).alias("gap_days"))
              .where(F.col("releases") >= least)
              .withColumn("next_due", F.date_add("last_release", F.floor(F.col("gap_days") + 0.5).cast("int"))))
    newest = F.broadcast(with_max(history, "run_date", "newest"))
    overdue = F.greatest(F.datediff("newest", "next_due"), F.lit(0)).cast("long")
    return rhythm.crossJoin(newest).select("dataset_id", "releases", "last_release", "gap_days", "next_due",
                                           overdue.alias("overdue_days"))


def publication_delays(history: DataFrame) -> DataFrame:
    """Per source host, the days from the end of a period to the run that first found its figures.

    A run finds a new period if its observation date ends later than all that
    the dataset had before.  The first date recorded for a dataset is passed
    over, as it may be old.  Delays are negative for periods still running.
    """
    ends = (history.select("dataset_id", "run_date", period_end("last_obs_date").alias("end")).where("end IS NOT NULL")
            .groupBy("dataset_id", "run_date").agg(F.max("end").alias("end")))
    in_order = Window.partitionBy("dataset_id").orderBy("run_date")
    new = (ends.withColumn("known", F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))).where("end > known")
           .select("dataset_id", F.datediff("run_date", "end").alias("delay"),
                   (F.row_number().over(in_order) == 1).alias("first")))
    with_url = F.when(F.col("source_url") != "", F.struct("run_date", "run_id", "source_url"))
    hosts = history.groupBy("dataset_id").agg(url_host(F.max(with_url)["source_url"]).alias("host"))
    return new.join(hosts, "dataset_id").groupBy("host").agg(
        F.count_if("first").alias("datasets"), F.count("*").alias("new_periods"),
        F.percentile("delay", 0.5).alias("median_delay"), F.max("delay").cast("long").alias("longest_delay"))


def download_outages(history: DataFrame) -> DataFrame:
    """Every stretch of consecutive failed runs of a dataset, with its causes and the day it recovered.

    A run failed if none of the dataset's rows in it is a success.  Runs without
    the dataset don't count.  An outage that still lasts is measured up to the
    newest run of the whole history.
    """
    success = F.coalesce(F.lower("download_status") == "success", F.lit(False))
    runs = history.groupBy("dataset_id", "run_date", "run_id").agg(
        F.max(success).alias("ok"), F.collect_set(F.when(F.col("failure_code") != "", F.col("failure_code"))).alias("codes"))
    in_order = Window.partitionBy("dataset_id").orderBy("run_date", "run_id")
    # Failed runs with the same number of successes before them belong together.
    runs = runs.withColumns({"successes": F.count_if("ok").over(in_order), "next": F.lead("run_date").over(in_order)})
    place = F.struct("run_date", "run_id")
    outages = runs.where("NOT ok").groupBy("dataset_id", "successes").agg(
        F.min(place).alias("first"), F.max(place).alias("last"), F.count("*").alias("failed_runs"),
        F.max_by("next", place).alias("recovered"), F.flatten(F.collect_list("codes")).alias("codes"))
    days = F.datediff(F.coalesce("recovered", "newest"), F.col("first.run_date")).cast("long")
    return outages.crossJoin(F.broadcast(with_max(history, "run_date", "newest"))).select(
        "dataset_id", F.col("first.run_date").alias("started"), F.col("first.run_id").alias("first_run"),
        F.col("last.run_date").alias("last_failed"), "failed_runs", "recovered", days.alias("days"),
        F.array_join(F.array_sort(F.array_distinct("codes")), ",").alias("failure_codes"))
