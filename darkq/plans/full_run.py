"""The complete run: from captures or question tables at any path to all reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darkq.operators import reports
from darkq.operators.geo import map_points
from darkq.plans.ingest import ingest_captures, write_stats
from darkq.plans.location import LOCATION_TOP_N, write_location_report
from darkq.plans.questions import frequency_reports, write_report_csvs
from darkq.session import shared_dir
from darkq.sources.tables import read_question_table, table_folder

# File types by the end of the name, as capture tools and table writers give them.
CAPTURE_ENDS = (".pcap", ".pcapng", ".pcap.gz")
TABLE_ENDS = (".parquet",)


def input_files(spark: SparkSession, path: str) -> list[str]:
    """All files that a path means: a file, a folder with all below it, or a glob of either.

    Hidden files, and those whose name or folder begins with an underscore, are left out.
    """
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(path)
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for match in fs.globStatus(pattern) or []:
        root = match.getPath().toString()
        if match.isFile():
            found.append(root)
            continue
        root = table_folder(spark, root)
        files = fs.listFiles(jvm.org.apache.hadoop.fs.Path(root), True)
        while files.hasNext():
            name = files.next().getPath().toString()
            if not any(part.startswith((".", "_")) for part in name[len(root) + 1 :].split("/")):
                found.append(name)
    if not found:
        raise FileNotFoundError(f"no files at {path}")
    return sorted(found)


def _question_rows(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """The question table of the captures or tables at ``path``; captures are turned into one first."""
    files = input_files(spark, path)
    if all(name.endswith(TABLE_ENDS) for name in files):
        return read_question_table(spark, files)
    if all(name.endswith(CAPTURE_ENDS) for name in files):
        table, stats = ingest_captures(spark, None, f"{out_dir}/questions.parquet", [(name, name) for name in files])
        write_stats(spark, f"{out_dir}/packet_count.json", stats)
        return table
    known = CAPTURE_ENDS + TABLE_ENDS
    strange = next((name for name in files if not name.endswith(known)), None)
    raise ValueError(f"{strange} is of no known type ({', '.join(known)})" if strange else f"{path} mixes captures and tables")


def full_run(spark: SparkSession, path: str, out_dir: str | None = None, top_n: int = 10, blocks: DataFrame | None = None) -> DataFrame:
    """All reports of the captures or question tables at ``path``, a file, a folder or a glob.

    The kind of input is told by the file names; anything else than captures or
    Parquet tables is an error, and so is a mixture.  Under ``out_dir`` come the question table
    and the packet count of captures, and each report as a CSV file.  With ``blocks``, a table
    of location ranges, the ten busiest sources are located too, whatever ``top_n`` is,
    and ``map_points`` holds those with coordinates.

    Returns (report, rank, key, freq, country, lat, lon, classification); the last
    four are NULL except in the location report, geoip_info.
    """
    out_dir = (out_dir or shared_dir(spark, "full_run")).rstrip("/")
    questions = _question_rows(spark, path, out_dir)
    frequency_reports(questions, top_n).write.mode("overwrite").parquet(f"{out_dir}/reports.parquet")
    table = spark.read.parquet(f"{out_dir}/reports.parquet")
    write_report_csvs(table, out_dir)
    location = {"country": "string", "lat": "double", "lon": "double", "classification": "string"}
    found = table.select("report", "rank", "key", "freq", *[F.lit(None).cast(kind).alias(name) for name, kind in location.items()])
    if blocks is None:
        return found
    located = write_location_report(questions, blocks, out_dir)
    map_points(located).write.mode("overwrite").parquet(f"{out_dir}/map_points.parquet")
    busiest = F.broadcast(reports.top_source_ips(questions, LOCATION_TOP_N))
    return found.unionByName(
        located.join(busiest, "src_ip").select(F.lit("geoip_info").alias("report"), "rank", F.col("src_ip").alias("key"), "freq", *location)
    )
