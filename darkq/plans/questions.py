"""Jobs over stored question tables (the five-column layout).

The table is trusted as stored: names are not normalised again and labels
are not recomputed, so 'BENIGN' and 'benign' are different classes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darkq.functions.names import CLASSIFY_SQL, QTYPE_LABEL_SQL, classify_name
from darkq.operators import reports
from darkq.operators.feed import question_rows
from darkq.plans.sql_common import EVENTS_CTE
from darkq.session import shared_dir
from darkq.sources.sinks import read_csv_report, write_csv_report, write_question_table
from darkq.sources.tables import read_question_table, read_table, stored_table, table_path

REPORT_NAMES = ("top_domains", "top_ips", "query_types", "classification_stats")


def question_table_scan(spark: SparkSession, base_dir: str, questions: str | None = None) -> DataFrame:
    """Read the stored question table as it is, in the fixed five-column layout.

    ``questions`` names another table: a file, a folder or a glob.
    """
    return read_question_table(spark, questions or table_path(base_dir, "query_log"))


def question_table_write(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the question rows as Snappy Parquet (replacing earlier output) and read it back."""
    out_path = out_path or shared_dir(spark, "question_table")
    write_question_table(question_table_scan(spark, base_dir), out_path)
    return read_question_table(spark, out_path)


def frequency_reports(questions: DataFrame, top_n: int = 10) -> DataFrame:
    """The four reports as one table: ``report, rank, key, freq``.

    Ranks are 1-based within a report, freq descending, ties by key
    ascending (types by numeric code), NULL last.
    """
    domains = reports.with_rank(
        reports.top_domains(questions, top_n), F.desc("freq"), F.asc("query_name")
    ).select(F.lit("top_domains").alias("report"), "rank", F.col("query_name").alias("key"), "freq")
    ips = reports.with_rank(
        reports.top_source_ips(questions, top_n), F.desc("freq"), F.asc("src_ip")
    ).select(F.lit("top_ips").alias("report"), "rank", F.col("src_ip").alias("key"), "freq")
    types = reports.with_rank(
        reports.query_type_distribution(questions), F.desc("freq"), F.asc("query_type")
    ).select(F.lit("query_types").alias("report"), "rank", F.col("qtype").alias("key"), "freq")
    classes = reports.with_rank(
        reports.classification_stats(questions), F.desc("freq"), F.asc_nulls_last("classification")
    ).select(F.lit("classification_stats").alias("report"), "rank", F.col("classification").alias("key"), "freq")
    return (
        domains.unionByName(ips)
        .unionByName(types)
        .unionByName(classes)
        .select("report", F.col("rank").cast("int").alias("rank"), "key", "freq")
    )


def write_report_csvs(report_table: DataFrame, out_dir: str) -> dict[str, str]:
    """Write each report as ``<name>.csv`` with the column names of the classic layout.

    top_domains: query_name,freq; top_ips: src_ip,freq; query_types:
    query_type,freq holding the type label; classification_stats:
    classification,freq.  Rows are in rank order.
    """
    headers = {
        "top_domains": "query_name",
        "top_ips": "src_ip",
        "query_types": "query_type",
        "classification_stats": "classification",
    }
    written = {}
    for name in REPORT_NAMES:
        rows = (
            report_table.where(F.col("report") == name)
            .orderBy("rank")
            .select(F.col("key").alias(headers[name]), "freq")
        )
        written[name] = write_csv_report(rows, out_dir, name)
    return written


def question_table_reports(
    spark: SparkSession, base_dir: str, top_n: int = 10, out_dir: str | None = None, questions: str | None = None
) -> DataFrame:
    """The four frequency reports of the stored question table, also written as CSV.

    ``questions`` names another table than the one in ``base_dir``.

    The report table is computed once and stored as Parquet beside the CSV
    files, which are then cut from it, so the input is scanned once per
    report and never again for the files.
    """
    out_dir = out_dir or shared_dir(spark, "question_table_reports")
    table = question_table_scan(spark, base_dir, questions)
    stored = f"{out_dir.rstrip('/')}/reports.parquet"
    frequency_reports(table, top_n).write.mode("overwrite").parquet(stored)
    table = spark.read.parquet(stored)
    write_report_csvs(table, out_dir)
    return table


def valid_key_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per report, rows whose key is valid for it (kept) and the rest (dropped).

    One scan and one global aggregate; no shuffle of rows.
    """
    q = question_table_scan(spark, base_dir)
    valid = {
        "top_domains": reports.valid_text_key(F.col("query_name")),
        "top_ips": reports.valid_text_key(F.col("src_ip")),
        "query_types": F.col("query_type").isNotNull(),
        "classification_stats": F.lit(True),
    }
    aggs = [F.count(F.lit(1)).alias("total")]
    aggs += [F.count(F.when(cond, 1)).alias(name) for name, cond in valid.items()]
    counts = q.agg(*aggs)
    stacked = ", ".join(f"'{name}', `{name}`" for name in valid)
    return counts.selectExpr(f"stack({len(valid)}, {stacked}) AS (report, kept)", "total").select(
        "report", "kept", (F.col("total") - F.col("kept")).alias("dropped")
    )


def query_type_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per type code, labelled, most frequent first, with no limit."""
    dist = reports.query_type_distribution(question_table_scan(spark, base_dir))
    ranked = reports.with_rank(dist, F.desc("freq"), F.asc("query_type"))
    return ranked.select(F.col("rank").cast("int"), "query_type", "qtype", "freq")


def classification_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per classification value (exact text, NULL its own row), most frequent first."""
    stats = reports.classification_stats(question_table_scan(spark, base_dir))
    ranked = reports.with_rank(stats, F.desc("freq"), F.asc_nulls_last("classification"))
    return ranked.select(F.col("rank").cast("int"), "classification", "freq")


def category_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each type's and each class's percentage of its own report total."""
    q = question_table_scan(spark, base_dir)
    types = reports.query_type_distribution(q).select(
        F.lit("query_types").alias("report"), F.col("qtype").alias("category"), "freq"
    )
    classes = reports.classification_stats(q).select(
        F.lit("classification_stats").alias("report"), F.col("classification").alias("category"), "freq"
    )
    return reports.share_of_total(types.unionByName(classes), partition=["report"])


def dominant_classification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid source's most frequent classification label."""
    return reports.dominant_classification(question_table_scan(spark, base_dir))


def classification_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored (name, label) pairs whose label differs from the keyword rule on the name."""
    q = question_table_scan(spark, base_dir)
    expected = classify_name(F.col("query_name"))
    return (
        q.select("query_name", "classification", expected.alias("expected"))
        .where(~F.col("classification").eqNullSafe(F.col("expected")))
        .groupBy("query_name", "classification", "expected")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def question_table_merge(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Fold stored question rows and feed events into one table with their origin.

    Log rows keep their values (NULLs and repeats included); feed rows are
    built one per event as the feed ingest does.  Written as one Parquet
    table (five columns plus ``origin``) and read back.
    """
    out_path = out_path or shared_dir(spark, "question_table_merge")
    log = question_table_scan(spark, base_dir).withColumn("origin", F.lit("log"))
    feed = question_rows(read_table(spark, base_dir, "dns_events")).drop("event_id").withColumn(
        "origin", F.lit("feed")
    )
    merged = log.unionByName(feed)
    write_question_table(merged, out_path, extra_columns=("origin",))
    return stored_table(spark, out_path)


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect) over the table ``query_log``.
# ---------------------------------------------------------------------------

QUESTION_TABLE_SCAN_SQL = "SELECT src_ip, query_name, query_type, timestamp, classification FROM query_log"

QUESTION_TABLE_WRITE_SQL = QUESTION_TABLE_SCAN_SQL

VALID_KEY_FILTER_SQL = """
SELECT report, kept, total - kept AS dropped FROM (
  SELECT 'top_domains' AS report,
         count(*) FILTER (WHERE query_name IS NOT NULL AND query_name <> '') AS kept, count(*) AS total
  FROM query_log
  UNION ALL SELECT 'top_ips', count(*) FILTER (WHERE src_ip IS NOT NULL AND src_ip <> ''), count(*) FROM query_log
  UNION ALL SELECT 'query_types', count(*) FILTER (WHERE query_type IS NOT NULL), count(*) FROM query_log
  UNION ALL SELECT 'classification_stats', count(*), count(*) FROM query_log)
"""

QUERY_TYPE_DISTRIBUTION_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY freq DESC, query_type) AS INTEGER) AS rank,
       query_type, {QTYPE_LABEL_SQL.format(code="query_type")} AS qtype, freq
FROM (SELECT query_type, count(*) AS freq FROM query_log WHERE query_type IS NOT NULL GROUP BY query_type)
"""

CLASSIFICATION_STATS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY freq DESC, classification ASC NULLS LAST) AS INTEGER) AS rank,
       classification, freq
FROM (SELECT classification, count(*) AS freq FROM query_log GROUP BY classification)
"""

CATEGORY_SHARE_SQL = f"""
WITH r AS (
  SELECT 'query_types' AS report, {QTYPE_LABEL_SQL.format(code="query_type")} AS category, count(*) AS freq
  FROM query_log WHERE query_type IS NOT NULL GROUP BY query_type
  UNION ALL
  SELECT 'classification_stats', classification, count(*) FROM query_log GROUP BY classification)
SELECT report, category, freq, 100.0 * freq / sum(freq) OVER (PARTITION BY report) AS pct FROM r
"""

DOMINANT_CLASSIFICATION_SQL = """
WITH q AS (SELECT * FROM query_log WHERE src_ip IS NOT NULL AND src_ip <> ''),
per AS (SELECT src_ip, classification, count(*) AS n FROM q GROUP BY src_ip, classification),
best AS (
  SELECT src_ip, classification,
         row_number() OVER (PARTITION BY src_ip ORDER BY n DESC, classification) AS r
  FROM per WHERE classification IS NOT NULL),
t AS (SELECT src_ip, count(*) AS rows FROM q GROUP BY src_ip)
SELECT t.src_ip, coalesce(b.classification, 'Unknown') AS classification, t.rows
FROM t LEFT JOIN best b ON b.src_ip = t.src_ip AND b.r = 1
"""

CLASSIFICATION_AUDIT_SQL = f"""
SELECT query_name, classification, expected, count(*) AS rows FROM (
  SELECT query_name, classification,
         CASE WHEN query_name IS NULL THEN 'suspicious' ELSE {CLASSIFY_SQL.format(name="query_name")} END AS expected
  FROM query_log)
WHERE classification IS DISTINCT FROM expected
GROUP BY query_name, classification, expected
"""

QUESTION_TABLE_REPORTS_SQL = f"""
WITH d AS (SELECT query_name AS k, count(*) AS freq FROM query_log
           WHERE query_name IS NOT NULL AND query_name <> '' GROUP BY 1),
i AS (SELECT src_ip AS k, count(*) AS freq FROM query_log WHERE src_ip IS NOT NULL AND src_ip <> '' GROUP BY 1),
t AS (SELECT query_type, count(*) AS freq FROM query_log WHERE query_type IS NOT NULL GROUP BY 1),
s AS (SELECT classification AS k, count(*) AS freq FROM query_log GROUP BY 1)
SELECT 'top_domains' AS report, CAST(r AS INTEGER) AS rank, k AS key, freq
FROM (SELECT *, row_number() OVER (ORDER BY freq DESC, k) AS r FROM d) WHERE r <= 10
UNION ALL
SELECT 'top_ips', CAST(r AS INTEGER), k, freq
FROM (SELECT *, row_number() OVER (ORDER BY freq DESC, k) AS r FROM i) WHERE r <= 10
UNION ALL
SELECT 'query_types', CAST(row_number() OVER (ORDER BY freq DESC, query_type) AS INTEGER),
       {QTYPE_LABEL_SQL.format(code="query_type")}, freq FROM t
UNION ALL
SELECT 'classification_stats', CAST(row_number() OVER (ORDER BY freq DESC, k ASC NULLS LAST) AS INTEGER), k, freq
FROM s
"""

QUESTION_TABLE_MERGE_SQL = f"""
WITH {EVENTS_CTE}
SELECT 'log' AS origin, src_ip, query_name, query_type, timestamp, classification FROM query_log
UNION ALL
SELECT 'feed', src_ip, name, qtype, epoch_us(ts) / 1e6, classification FROM c
"""
