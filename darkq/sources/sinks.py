"""Writers: the question table as Parquet and reports as CSV files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darkq.schema import QUESTION_SCHEMA
from darkq.sources.tables import COPIES, CURRENT, table_folder

# CSV dialect of the reports: header row, RFC 4180 quoting (a quote inside a
# value is doubled), values kept byte for byte (no white-space trimming), and
# both NULL and '' written as an empty field.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
}

# Options to read the report files back as written.
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def as_question_table(df: DataFrame) -> DataFrame:
    """Project and cast to the five question columns in their fixed order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in QUESTION_SCHEMA.fields])


def replace_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as Snappy Parquet at ``path``, in place of an earlier table, in one step.

    The folder holds two copies by turns, and a small file that names the current
    one.  The rows go to the other copy, and only once they are complete is
    that file replaced, by a rename that the file system does at once.  So at
    every moment, and after a stop at any point, :func:`~darkq.sources.tables.stored_table` finds the
    whole earlier or the whole new table, and repeated runs keep no more than two.
    ``df`` may read the table that it replaces.  A table has one writer at a time.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    other = COPIES[table_folder(spark, path) == f"{path}/{COPIES[0]}"]
    df.write.mode("overwrite").option("compression", "snappy").parquet(f"{path}/{other}")
    name_current(spark, path, other)


def name_current(spark: SparkSession, path: str, folder: str) -> None:
    """Make ``folder`` the one that counts inside ``path``, in one step."""
    jvm, fs, target = _hadoop_fs(spark, f"{path}/{CURRENT}")
    named = jvm.org.apache.hadoop.fs.Path(f"{path}/_next-{uuid.uuid4().hex}")
    out = fs.create(named, True)
    out.write(bytearray(folder.encode("utf-8")))
    out.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    overwrite = spark.sparkContext._gateway.new_array(rename, 1)
    overwrite[0] = rename.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(fs.makeQualified(named), fs.makeQualified(target), overwrite)


def write_once(df: DataFrame, path: str) -> bool:
    """Write ``df`` as Parquet at ``path`` unless it is there already; tells whether it was written.

    The folder appears only once it is complete, so a step repeated after a
    failure either finds its whole result or writes it anew.
    """
    jvm, fs, target = _hadoop_fs(df.sparkSession, path)
    if fs.exists(target):
        return False
    parent, _, name = path.rstrip("/").rpartition("/")
    staging = f"{parent}/.staging-{uuid.uuid4().hex}-{name}"
    df.write.parquet(staging)
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(staging), target):
        raise OSError(f"{path} cannot be written")
    return True


def remove_written(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling run wrote itself with :func:`write_once`."""
    _jvm, fs, target = _hadoop_fs(spark, path)
    fs.delete(target, True)


def write_question_table(df: DataFrame, path: str, extra_columns: tuple[str, ...] = ()) -> None:
    """Write question rows as Snappy Parquet, replacing earlier output.

    An empty input still writes a typed table with the five columns.
    """
    table = as_question_table(df) if not extra_columns else df.select(
        *[F.col(c) for c in extra_columns],
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in QUESTION_SCHEMA.fields],
    )
    replace_table(table, path)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, jpath


def write_csv_report(df: DataFrame, out_dir: str, name: str) -> str:
    """Write one small report as ``<out_dir>/<name>.csv``, a single CSV file.

    Reports are aggregates (top-n lists or per-category counts), so one
    sorted partition is written; the part file is then moved into place.
    Returns the path of the file.
    """
    spark = df.sparkSession
    staging = f"{out_dir.rstrip('/')}/_staging_{name}_{uuid.uuid4().hex}"
    target = f"{out_dir.rstrip('/')}/{name}.csv"
    df.coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(staging)
    jvm, fs, staging_path = _hadoop_fs(spark, staging)
    parts = [s.getPath() for s in fs.listStatus(staging_path) if s.getPath().getName().startswith("part-")]
    target_path = jvm.org.apache.hadoop.fs.Path(target)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    if parts:
        # Copy with overwrite: an earlier report of the same name is replaced.
        jvm.org.apache.hadoop.fs.FileUtil.copy(fs, parts[0], fs, target_path, False, True, conf)
    else:
        # Spark writes no part file for an empty result: write the header only.
        out = fs.create(target_path, True)
        out.write(bytearray((",".join(df.columns) + "\n").encode("utf-8")))
        out.close()
    fs.delete(staging_path, True)
    return target


def read_csv_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report file written by :func:`write_csv_report` (all columns text)."""
    return spark.read.options(**CSV_READ_OPTIONS).csv(path)
