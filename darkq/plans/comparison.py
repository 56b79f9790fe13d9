"""Comparing two question tables: what is new, gone, or has another share of the traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darkq.functions.names import qtype_label
from darkq.plans.ingest import capture_ingest
from darkq.plans.questions import REPORT_NAMES
from darkq.session import shared_dir
from darkq.sources.sinks import CSV_OPTIONS


def compare_tables(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row per report and key of two question tables, with its rows and share in each.

    The reports are the four frequency reports with all of their keys.  Keys
    compare exactly; names and sources that are NULL or '' are no keys, and a NULL
    classification is one.  ``status`` is new, gone or kept.  Both tables are
    counted in one pass, so the shuffle carries a row per key and task.
    """
    keys = {
        "top_domains": F.expr("nullif(query_name, '')"),
        "top_ips": F.expr("nullif(src_ip, '')"),
        "query_types": qtype_label(F.col("query_type")),
        "classification_stats": F.col("classification"),
    }
    entries = F.array(*[F.struct(F.lit(name).alias("report"), keys[name].alias("key")) for name in REPORT_NAMES])

    def listed(table: DataFrame, newer: bool) -> DataFrame:
        return table.select(F.lit(newer).alias("newer"), F.inline(entries))

    rows = listed(before, False).unionByName(listed(after, True)).where("key is not null or report = 'classification_stats'")
    counts = rows.groupBy("report", "key").agg(
        F.count_if(~F.col("newer")).alias("freq_before"), F.count_if("newer").alias("freq_after")
    )
    # One row per report.
    totals = counts.groupBy("report").agg(F.sum("freq_before").alias("all_before"), F.sum("freq_after").alias("all_after"))

    def share(when: str):
        return F.when(F.col(f"all_{when}") > 0, F.col(f"freq_{when}") / F.col(f"all_{when}")).otherwise(0.0).alias(f"share_{when}")

    status = F.when(F.col("freq_before") == 0, "new").when(F.col("freq_after") == 0, "gone").otherwise("kept")
    return counts.join(F.broadcast(totals), "report").select(
        "report", "key", "freq_before", "freq_after", share("before"), share("after"), status.alias("status")
    )


def run_comparison(spark: SparkSession, captures: str, before: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Compare the traffic of capture files with an earlier question table.

    Under ``out_dir`` come the captures' question table, the comparison as
    Parquet, and a folder of CSV files per report, largest change of share first.
    A report lists every key, which can be more than one file should hold.
    """
    out_dir = (out_dir or shared_dir(spark, "run_comparison")).rstrip("/")
    after = capture_ingest(spark, captures, f"{out_dir}/questions.parquet")
    compare_tables(before, after).write.mode("overwrite").parquet(f"{out_dir}/comparison.parquet")
    found = spark.read.parquet(f"{out_dir}/comparison.parquet")
    change = F.abs(F.col("share_after") - F.col("share_before"))
    for name in REPORT_NAMES:
        rows = found.where(F.col("report") == name).drop("report").orderBy(change.desc(), "key")
        rows.write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{out_dir}/{name}")
    return found
