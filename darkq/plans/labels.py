"""Analyst labels of sources: current label, version history and traffic coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from darkq.operators.feed import distinct_events
from darkq.plans.sql_common import EVENTS_CTE
from darkq.session import path_exists, shared_dir
from darkq.sources.sinks import replace_table
from darkq.sources.tables import read_table, stored_table

LABEL_COLUMNS = ("src_ip", "label", "labelled_by", "labelled_at")


def _labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "source_labels").select(*LABEL_COLUMNS)


def current_labels(rows: DataFrame) -> DataFrame:
    """Latest label per source with the set of labels it ever had (``label_set``).

    Exact repeated rows count once.  The latest ``labelled_at`` wins; ties
    go to the lowest label, then the lowest ``labelled_by``.
    """
    rows = rows.select(*LABEL_COLUMNS).distinct()
    latest_time = rows.groupBy("src_ip").agg(
        F.max("labelled_at").alias("latest"), F.array_sort(F.collect_set("label")).alias("label_set")
    )
    at_latest = rows.join(latest_time, "src_ip").where(F.col("labelled_at") == F.col("latest"))
    chosen = at_latest.groupBy("src_ip", "latest", "label_set").agg(
        F.min(F.struct("label", "labelled_by")).alias("pick")
    )
    return chosen.select(
        "src_ip",
        F.col("pick.label").alias("label"),
        F.col("pick.labelled_by").alias("labelled_by"),
        F.col("latest").alias("labelled_at"),
        "label_set",
    )


def merge_current_labels(current: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Upsert new label rows into a table made by :func:`current_labels`, by src_ip.

    Untouched sources keep their row; touched ones are recomputed from
    their current row, their known labels and the new rows.
    """
    touched = new_rows.select("src_ip").distinct()
    kept = current.join(touched, "src_ip", "left_anti")
    old = current.join(touched, "src_ip", "left_semi")
    history = old.select(*LABEL_COLUMNS)
    known = old.select("src_ip", F.explode("label_set").alias("label"))
    merged = current_labels(history.unionByName(new_rows.select(*LABEL_COLUMNS)))
    sets = (
        known.unionByName(new_rows.select("src_ip", "label"))
        .groupBy("src_ip")
        .agg(F.array_sort(F.collect_set("label")).alias("label_set"))
    )
    return kept.unionByName(merged.drop("label_set").join(sets, "src_ip"))


def present_current(current: DataFrame) -> DataFrame:
    return current.select(
        *LABEL_COLUMNS,
        F.size("label_set").cast("bigint").alias("labels"),
        (F.size("label_set") > 1).alias("relabelled"),
    )


def source_label_current(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The latest analyst label per source, with how many labels it has had.

    Label rows are merged into the table ``current`` under ``out_dir``; merging
    a row again changes nothing.
    """
    path = f"{(out_dir or shared_dir(spark, 'source_label_current')).rstrip('/')}/current"
    rows = _labels(spark, base_dir)
    replace_table(merge_current_labels(_stored(spark, path, current_labels(rows)), rows), path)
    return present_current(stored_table(spark, path))


def label_history(rows: DataFrame) -> DataFrame:
    """Validity intervals of each source's labels (one row per version)."""
    rows = rows.select(*LABEL_COLUMNS).distinct()
    same_time = Window.partitionBy("src_ip", "labelled_at").orderBy("label", "labelled_by")
    single = rows.withColumn("_k", F.row_number().over(same_time)).where(F.col("_k") == 1).drop("_k")
    ordered = Window.partitionBy("src_ip").orderBy("labelled_at")
    starts = single.withColumn("_prev", F.lag("label").over(ordered)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("label"))
    )
    versions = starts.withColumn("version", F.row_number().over(ordered)).withColumn(
        "valid_to", F.lead("labelled_at").over(ordered)
    )
    return versions.select(
        "src_ip",
        F.col("version").cast("int"),
        "label",
        "labelled_by",
        F.col("labelled_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def merge_label_history(history: DataFrame, known_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The history of all rows, from the history of ``known_rows`` and newly arrived ones.

    Only sources with new rows are worked out again, from all of their rows:
    a row that arrives late can split an earlier version or open the first one.
    """
    touched = new_rows.select("src_ip").distinct()
    kept = history.join(touched, "src_ip", "left_anti")
    rows = known_rows.join(touched, "src_ip", "left_semi").select(*LABEL_COLUMNS)
    return kept.unionByName(label_history(rows.unionByName(new_rows.select(*LABEL_COLUMNS))))


def source_label_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The full label history of each source as validity intervals.

    New label rows are merged into the tables ``history`` and ``rows`` under
    ``out_dir``.  The rows are stored last, so a run that broke off is made up for
    by the next one.
    """
    out_dir = (out_dir or shared_dir(spark, "source_label_history")).rstrip("/")
    rows = _labels(spark, base_dir).distinct()
    known = _stored(spark, f"{out_dir}/rows", rows)
    new = rows.subtract(known)
    replace_table(merge_label_history(_stored(spark, f"{out_dir}/history", label_history(rows)), known, new), f"{out_dir}/history")
    new.write.mode("append").parquet(f"{out_dir}/rows")
    return stored_table(spark, f"{out_dir}/history")


def _stored(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The table at ``path``, or an empty one with the columns of ``like``."""
    return stored_table(spark, path) if path_exists(spark, path) else spark.createDataFrame([], like.schema)


def label_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Traffic per current analyst label, and of unlabelled sources."""
    events = distinct_events(read_table(spark, base_dir, "dns_events"), "src_ip", "is_response").where(
        F.col("src_ip").isNotNull()
    )
    per_source = events.groupBy("src_ip").agg(
        F.count(F.lit(1)).alias("events"), F.count(F.when(F.col("is_response"), 1)).alias("responses")
    )
    current = current_labels(_labels(spark, base_dir)).select("src_ip", "label")
    labelled = per_source.join(current, "src_ip", "left").withColumn(
        "label", F.coalesce(F.col("label"), F.lit("unlabelled"))
    )
    summary = labelled.groupBy("label").agg(
        F.count(F.lit(1)).alias("sources"),
        F.sum("events").cast("bigint").alias("events"),
        F.sum("responses").cast("bigint").alias("responses"),
    )
    share = F.col("events") / F.sum("events").over(Window.partitionBy())
    return summary.select("label", "sources", "events", share.alias("share"), "responses")


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect) over the input tables.
# ---------------------------------------------------------------------------

_CURRENT_CTE = """d AS (SELECT DISTINCT src_ip, label, labelled_by, labelled_at FROM source_labels),
cur AS (
  SELECT src_ip, label, labelled_by, labelled_at FROM d
  QUALIFY row_number() OVER (PARTITION BY src_ip ORDER BY labelled_at DESC, label, labelled_by) = 1),
cnt AS (SELECT src_ip, count(DISTINCT label) AS labels FROM d GROUP BY src_ip)"""

SOURCE_LABEL_CURRENT_SQL = f"""
WITH {_CURRENT_CTE}
SELECT cur.src_ip, label, labelled_by, labelled_at, cnt.labels, cnt.labels > 1 AS relabelled
FROM cur JOIN cnt USING (src_ip)
"""

SOURCE_LABEL_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT src_ip, label, labelled_by, labelled_at FROM source_labels),
one AS (
  SELECT * FROM d
  QUALIFY row_number() OVER (PARTITION BY src_ip, labelled_at ORDER BY label, labelled_by) = 1),
starts AS (
  SELECT * FROM one
  QUALIFY lag(label) OVER (PARTITION BY src_ip ORDER BY labelled_at) IS DISTINCT FROM label)
SELECT src_ip, CAST(row_number() OVER w AS INTEGER) AS version, label, labelled_by, labelled_at AS valid_from,
       lead(labelled_at) OVER w AS valid_to, lead(labelled_at) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY src_ip ORDER BY labelled_at)
"""

LABEL_COVERAGE_SQL = f"""
WITH {EVENTS_CTE}, {_CURRENT_CTE},
ps AS (SELECT src_ip, count(*) AS events, count(*) FILTER (WHERE is_response) AS responses
       FROM e WHERE src_ip IS NOT NULL GROUP BY src_ip),
s AS (
  SELECT coalesce(cur.label, 'unlabelled') AS label, count(*) AS sources, sum(events)::BIGINT AS events,
         sum(responses)::BIGINT AS responses
  FROM ps LEFT JOIN cur USING (src_ip) GROUP BY 1)
SELECT label, sources, events, events / sum(events) OVER () AS share, responses FROM s
"""
