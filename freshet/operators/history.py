"""Jobs over the audit's run history: baselines, deltas, reports and counters.

The run history holds one row per (run, dataset) as earlier audit runs
recorded it.  Rows may arrive out of run order, be appended twice, or carry
empty strings for absent text.  Every operator here reduces per key with a
map-side-combining aggregate (:func:`freshet.functions.ordering.pick_top`)
and joins bounded one-row tables by broadcast, so a hot dataset or URL never
lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freshet.functions.ordering import pick_top, rows_before_latest, rows_of_latest
from freshet.functions.periods import period_end, report_start, staleness_label
from freshet.functions.text import blank_null, clean, desc_text, strip_ws

TEXT_COLUMNS = ["source_url", "last_obs_date", "last_refresh_date", "file_format",
                "download_status", "failure_code", "column_used"]

# Within one run a dataset may be logged more than once; the fullest record
# (largest row count, then largest file) represents it.  The remaining fields
# only make the choice deterministic between differing records.
TIE_BREAK_COLUMNS = ["row_count", "file_size_bytes", "source_url", "last_obs_date",
                     "last_refresh_date", "download_status", "failure_code", "file_format",
                     "column_used", "files_checked", "extraction_time_sec"]


def within_run_order():
    return [F.col(c) for c in TIE_BREAK_COLUMNS]


def latest_order():
    return [F.col("run_date"), F.col("run_id")] + within_run_order()


def blanks_to_null(history: DataFrame, columns=TEXT_COLUMNS) -> DataFrame:
    """Read empty (or all-space) descriptive strings as NULL."""
    present = [c for c in columns if c in history.columns]
    return history.withColumns({c: blank_null(c) for c in present})


def current_run(history: DataFrame) -> DataFrame:
    """Rows of the newest run (greatest ``run_id``), one per dataset."""
    return pick_top(rows_of_latest(history), ["dataset_id"], within_run_order())


def latest_per_dataset(history: DataFrame, require: str = "none") -> DataFrame:
    """Each dataset's latest recorded row: the baseline for the next run.

    ``require`` is ``obs`` or ``refresh`` to consider only rows that carry an
    observation or refresh date, or ``none``.  The filter applies before the
    choice, so a dataset whose newest run found nothing keeps its last date.
    """
    h = blanks_to_null(history)
    if require == "obs":
        h = h.where(F.col("last_obs_date").isNotNull())
    elif require == "refresh":
        h = h.where(F.col("last_refresh_date").isNotNull())
    elif require != "none":
        raise ValueError(f"require must be obs, refresh or none, not {require!r}")
    top = pick_top(h, ["dataset_id"], latest_order())
    return top.select("dataset_id", F.col("source_url").alias("url"), "last_obs_date",
                      "last_refresh_date", "row_count", "run_id")


def _previous_rows(history: DataFrame, current: DataFrame, url_fallback: bool) -> DataFrame:
    """Attach ``prev`` (a struct of the previous record) to each current row.

    The previous record is the latest row of an earlier run with the same
    dataset id; only when there is none, the latest earlier row sharing the
    current URL (least dataset id among ties).  The two lookups are never
    mixed field by field.
    """
    prior = rows_before_latest(history)
    fields = prior.columns
    by_id = pick_top(prior, ["dataset_id"], latest_order()).select(
        "dataset_id", F.struct(*fields).alias("prev_id"))
    out = current.join(by_id, "dataset_id", "left")
    if url_fallback:
        by_url = pick_top(prior.where(F.col("source_url").isNotNull()), ["source_url"],
                          [F.col("run_date"), F.col("run_id"), desc_text("dataset_id")]
                          + within_run_order()).select(
            F.col("source_url").alias("_url"), F.struct(*fields).alias("prev_url"))
        out = out.join(by_url, out["source_url"] == by_url["_url"], "left").drop("_url")
        prev = F.when(F.col("prev_id").isNotNull(), F.col("prev_id")).otherwise(F.col("prev_url"))
        out = out.withColumn("prev", prev).drop("prev_id", "prev_url")
    else:
        out = out.withColumnRenamed("prev_id", "prev")
    return out


def _net_changes(current, previous):
    both = current.isNotNull() & previous.isNotNull()
    return (F.when(both, F.greatest(F.lit(0), current - previous)),
            F.when(both, F.greatest(F.lit(0), previous - current)))


DELTA_COLUMNS = ["dataset_id", "source_url", "last_obs_date", "prev_last_obs_date",
                 "date_delta_days", "data_freshness_days", "staleness_label",
                 "last_refresh_date", "prev_last_refresh_date", "refresh_date_delta_days",
                 "row_count_current", "row_count_previous", "row_additions", "row_deletions"]


def compute_delta(history: DataFrame, keep_run: bool = False) -> DataFrame:
    """Per dataset of the newest run: what moved since its previous record.

    Observation and refresh dates are compared at their end of period, the
    age is counted from the run date, and row counts give net additions and
    deletions.  Only datasets with an observation or refresh date are
    reported.  ``keep_run`` adds ``run_id`` and ``run_date`` for storage.
    """
    h = blanks_to_null(history)
    cur = current_run(h.where(F.col("last_obs_date").isNotNull()
                              | F.col("last_refresh_date").isNotNull()))
    # The newest run is the greatest run id overall, even when its rows carry no dates.
    cur = cur.join(F.broadcast(h.agg(F.max("run_id").alias("run_id"))), "run_id", "left_semi")
    joined = _previous_rows(h, cur, url_fallback=True)
    obs_end = period_end("last_obs_date")
    prev_obs_end = period_end(F.col("prev.last_obs_date"))
    additions, deletions = _net_changes(F.col("row_count"), F.col("prev.row_count"))
    age = F.datediff(F.col("run_date"), obs_end).cast("long")
    out = joined.select(
        "dataset_id", "source_url", "last_obs_date",
        F.col("prev.last_obs_date").alias("prev_last_obs_date"),
        F.datediff(obs_end, prev_obs_end).cast("long").alias("date_delta_days"),
        age.alias("data_freshness_days"),
        staleness_label(age).alias("staleness_label"),
        "last_refresh_date",
        F.col("prev.last_refresh_date").alias("prev_last_refresh_date"),
        F.datediff(period_end("last_refresh_date"),
                   period_end(F.col("prev.last_refresh_date"))).cast("long").alias("refresh_date_delta_days"),
        F.col("row_count").alias("row_count_current"),
        F.col("prev.row_count").alias("row_count_previous"),
        additions.alias("row_additions"), deletions.alias("row_deletions"),
        "run_id", "run_date")
    return out if keep_run else out.drop("run_id", "run_date")


REPORT_COLUMNS = ["dataset_id", "source_url", "download_status", "download_failure_code",
                  "last_obs_date", "prev_last_obs_date", "obs_date_delta_days", "refresh_date",
                  "file_row_count", "prev_file_row_count", "row_additions", "row_deletions",
                  "column_used", "files_checked"]


def run_report(history: DataFrame) -> DataFrame:
    """Every dataset of the newest run, successes and failures, against its previous record.

    Dates compare at their start of period; the previous record is looked up
    by dataset id only.  Sorted by dataset id.
    """
    h = blanks_to_null(history)
    cur = current_run(h)
    joined = _previous_rows(h, cur, url_fallback=False)
    additions, deletions = _net_changes(F.col("row_count"), F.col("prev.row_count"))
    return joined.select(
        "dataset_id", "source_url",
        F.coalesce(F.col("download_status"), F.lit("unknown")).alias("download_status"),
        F.col("failure_code").alias("download_failure_code"),
        "last_obs_date", F.col("prev.last_obs_date").alias("prev_last_obs_date"),
        F.datediff(report_start("last_obs_date"),
                   report_start(F.col("prev.last_obs_date"))).cast("long").alias("obs_date_delta_days"),
        F.col("run_date").alias("refresh_date"),
        F.col("row_count").alias("file_row_count"),
        F.col("prev.row_count").alias("prev_file_row_count"),
        additions.alias("row_additions"), deletions.alias("row_deletions"),
        "column_used", "files_checked",
    ).orderBy("dataset_id")


def report_summary(report: DataFrame) -> DataFrame:
    """One-row counts over a run report."""
    delta = F.col("obs_date_delta_days")
    return report.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("last_obs_date").isNotNull()).alias("with_date"),
        F.count_if(F.col("last_obs_date").isNotNull()
                   & F.col("prev_last_obs_date").isNotNull()).alias("compared"),
        F.count_if(delta > 0).alias("refreshed"),
        F.count_if(F.col("prev_last_obs_date").isNotNull()
                   & (delta.isNull() | (delta == 0))).alias("stale"),
    ).select(*[F.col(c).cast("long") for c in
               ["total", "with_date", "compared", "refreshed", "stale"]])


def stage_counts(history: DataFrame) -> DataFrame:
    """Per stage of the newest run, how many datasets passed it out of the run's total."""
    cur = current_run(blanks_to_null(history))
    counts = cur.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.lower(strip_ws("download_status")) == "success").alias("downloaded"),
        F.count_if(F.col("last_obs_date").isNotNull()).alias("with_obs_date"),
        F.count_if(F.col("last_refresh_date").isNotNull()).alias("with_refresh_date"),
    )
    stages = F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).cast("long").alias("ok"))
                       for s in ["downloaded", "with_obs_date", "with_refresh_date"]])
    return counts.select(F.inline(stages), F.col("total").cast("long").alias("total"))


def dataset_universe(history: DataFrame) -> DataFrame:
    """Ids of the newest run that carry an observation date or a refresh date."""
    cur = rows_of_latest(history)
    with_obs = cur.where(clean("last_obs_date").isNotNull()).select("dataset_id")
    with_refresh = cur.where(clean("last_refresh_date").isNotNull()).select("dataset_id")
    return with_obs.union(with_refresh).distinct()


def first_year_anywhere(c):
    """The first year 1900-2099 appearing anywhere in the text, as an int."""
    y = F.regexp_extract(c, r"(20\d{2}|19\d{2})", 1)
    return F.when(y != "", y.try_cast("int"))


def check_refresh_consistency(history: DataFrame) -> DataFrame:
    """Whether each dataset's observation year does not exceed its source's refresh year."""
    cur = current_run(blanks_to_null(history))
    obs_year = first_year_anywhere(F.col("last_obs_date"))
    refresh_year = first_year_anywhere(F.col("last_refresh_date"))
    return cur.select("dataset_id", "last_obs_date", "last_refresh_date",
                      (obs_year <= refresh_year).alias("consistent"))


def previous_snapshot(history: DataFrame) -> DataFrame:
    """As-of join: for each (run, dataset), the dataset's record in the latest earlier run.

    Only earlier rows with a row count qualify.  Probes and candidates are
    unioned and ordered by run id, probes before candidates of the same run,
    so ``last(ignorenulls)`` over the preceding rows finds the strictly
    earlier record.  A dataset's rows number at most its runs, so the
    per-dataset window stays small however large the history grows.
    """
    h = blanks_to_null(history)
    candidates = pick_top(h.where(F.col("row_count").isNotNull()),
                          ["dataset_id", "run_id"], within_run_order())
    probes = h.select("run_id", "dataset_id").distinct()
    rows = probes.select("run_id", "dataset_id", F.lit(0).alias("_kind"),
                         F.lit(None).cast("struct<run_id:string,row_count:bigint,last_obs_date:string>")
                         .alias("_rec")).unionByName(
        candidates.select("run_id", "dataset_id", F.lit(1).alias("_kind"),
                          F.struct("run_id", "row_count", "last_obs_date").alias("_rec")))
    w = (Window.partitionBy("dataset_id").orderBy("run_id", "_kind")
         .rowsBetween(Window.unboundedPreceding, -1))
    found = rows.withColumn("_prev", F.last("_rec", ignorenulls=True).over(w)).where(F.col("_kind") == 0)
    return found.select("run_id", "dataset_id",
                        F.col("_prev.run_id").alias("prev_run_id"),
                        F.col("_prev.row_count").alias("prev_row_count"),
                        F.col("_prev.last_obs_date").alias("prev_last_obs_date"))


def upsert_results(existing: DataFrame, updates: DataFrame, key: str = "dataset_id") -> DataFrame:
    """Merge: every update row, plus each existing row whose key has no update.

    A new record replaces the whole old one; fields are never mixed.
    """
    kept = existing.join(updates.select(key), key, "left_anti")
    return updates.unionByName(kept)


def upsert_newest_run(history: DataFrame) -> DataFrame:
    """The running results table after merging the newest run into all earlier ones."""
    cols = ["dataset_id", "run_id", "last_obs_date", "last_refresh_date", "row_count", "download_status"]
    existing = pick_top(rows_before_latest(history), ["dataset_id"], latest_order())
    updates = pick_top(rows_of_latest(history), ["dataset_id"], latest_order())
    return upsert_results(existing.select(*cols), updates.select(*cols))


def observation_advances(history: DataFrame) -> DataFrame:
    """Per dataset, how often its recorded last observation date changed between runs."""
    h = history.where(clean("last_obs_date").isNotNull()).select(
        "dataset_id", "run_date", "run_id", clean("last_obs_date").alias("obs"),
        *[c for c in history.columns if c not in ("dataset_id", "run_date", "run_id")]).distinct()
    w = Window.partitionBy("dataset_id").orderBy("run_date", "run_id", "obs")
    steps = h.select("dataset_id", "run_date", "run_id", "obs",
                     F.lag("obs").over(w).alias("_before"))
    return steps.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("_before").isNotNull() & (F.col("_before") != F.col("obs"))).cast("long").alias("advances"),
        F.min_by("run_id", F.struct("run_date", "run_id")).alias("first_run"),
        F.max_by("run_id", F.struct("run_date", "run_id")).alias("last_run"),
    )


def failure_code_trends(history: DataFrame) -> DataFrame:
    """Distinct failed datasets per calendar month of run date and failure code."""
    failed = history.where(F.lower(strip_ws("download_status")) == "failed")
    code = F.coalesce(clean("failure_code"), F.lit("unknown"))
    return (failed.select(F.trunc("run_date", "month").alias("month"), code.alias("code"), "dataset_id")
            .groupBy("month", "code").agg(F.count_distinct("dataset_id").alias("datasets")))


def url_host(url_col):
    """Lower-cased authority of a URL without ``www.`` or a port; NULL without one."""
    host = F.lower(F.regexp_extract(url_col, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    host = F.regexp_replace(F.regexp_replace(host, r"^[^@]*@", ""), r":\d*$", "")
    host = F.regexp_replace(host, r"^www\.", "")
    return F.when(host != "", host)


def staleness_by_host(delta: DataFrame) -> DataFrame:
    """How many datasets of the newest run fall in each freshness label, per source host."""
    return (delta.select(url_host(F.col("source_url")).alias("host"), "staleness_label")
            .groupBy("host", "staleness_label").agg(F.count(F.lit(1)).alias("datasets")))


def catalog_history_drift(catalog: DataFrame, history: DataFrame) -> DataFrame:
    """Catalog datasets whose recorded observation date disagrees with run history."""
    cat_date = clean("last_obs_date")
    cat = catalog.select(strip_ws("dataset_id").alias("dataset_id"),
                         F.when(cat_date != "not_possible", cat_date).alias("catalog_date"))
    hist = latest_per_dataset(history, "obs").select(
        "dataset_id", strip_ws("last_obs_date").alias("history_date"))
    both = cat.join(hist, "dataset_id")
    return both.where(F.col("catalog_date").isNull()
                      | (F.col("catalog_date") != F.col("history_date")))


def shift_history_periods(history: DataFrame, period_col: str = "period") -> DataFrame:
    """Move each row's run date by the row's own signed period, printed at its grain."""
    from freshet.functions.periods import shift_by_period
    return history.select("run_id", "dataset_id", F.col(period_col).alias("period"),
                          shift_by_period("run_date", period_col).alias("shifted"))
