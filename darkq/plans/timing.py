"""When traffic comes: the beat of single sources, and the levels of sensors."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darkq.operators.feed import distinct_events
from darkq.plans.sql_common import EVENTS_CTE
from darkq.session import ship_package
from darkq.sources.tables import read_table

MINUTE, HOUR, DAY = 60_000_000, 3_600_000_000, 86_400_000_000
BEACON_SCHEMA = "src_ip string, beats bigint, period int, hits bigint, strength double, activity double"
SEGMENT_SCHEMA = "sensor_id bigint, step string, seq int, segment_start timestamp, segment_end timestamp, mean double, change double"


def recurrences(beats: np.ndarray, max_period: int) -> np.ndarray:
    """For each number of minutes up to ``max_period``, how many beats have another one exactly so much later."""
    found = np.zeros(max_period + 1, np.int64)
    for step in range(1, len(beats)):
        apart = beats[step:] - beats[:-step]
        apart = apart[apart <= max_period]
        if not len(apart):
            break
        found += np.bincount(apart, minlength=max_period + 1)
    return found


def beaconing_sources(spark: SparkSession, base_dir: str, min_beats: int = 10, max_period: int = 1440) -> DataFrame:
    """For each source with enough active minutes, the interval at which its queries recur most reliably.

    ``strength`` is the share of its active minutes (beats) followed by another
    exactly one period later, and ``activity`` the share of minutes that are
    active at all: a beacon has only the first.  Queries collapse to minutes
    before they are brought together, so what one task holds of a source is
    bounded by the minutes of the time span, not by traffic.
    """
    ship_package(spark)
    queries = read_table(spark, base_dir, "dns_events").where("not is_response and src_ip is not null")
    minutes = queries.select("src_ip", F.floor(F.unix_micros("ts") / MINUTE).alias("minute")).distinct()
    beats = minutes.groupBy("src_ip").agg(F.sort_array(F.collect_list("minute")).alias("beats")).where(F.size("beats") >= max(min_beats, 1))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for source, times in zip(batch["src_ip"], batch["beats"]):
                hits = recurrences(times, max_period)
                period = int(hits.argmax())
                strength = float(hits[period]) / (len(times) - 1) if len(times) > 1 else 0.0
                rows.append((source, len(times), period or None, int(hits[period]), strength, len(times) / int(times[-1] - times[0] + 1)))
            found = pd.DataFrame(rows, columns=["src_ip", "beats", "period", "hits", "strength", "activity"])
            yield found.astype({"period": "Int32"})

    return beats.mapInPandas(measure, BEACON_SCHEMA)


def best_segments(counts: np.ndarray) -> list[int]:
    """Where the segments of a series start, so that squared deviations and a price per segment have the least sum.

    The price is 2 ln(T) times half the mean squared difference of neighbours.
    Every start that can still be the best is tried for every end.  Of equal sums,
    fewer segments win, then the earlier first differing cut.
    """
    total = len(counts)
    if total < 2:
        return [0]
    price = 2 * math.log(total) * float(np.mean(np.diff(counts.astype(np.float64)) ** 2)) / 2
    centred = counts.astype(np.longdouble) - np.mean(counts.astype(np.longdouble))
    sums, squares = (np.concatenate([[0], np.cumsum(values)]) for values in (centred, centred**2))
    least, cuts = np.zeros(total + 1, np.longdouble), [[] for _ in range(total + 1)]
    starts = np.array([0])
    for end in range(1, total + 1):
        inside = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        cost = least[starts] + np.maximum(inside, 0)
        lowest = cost.min() + price
        equal = starts[cost + price <= lowest * (1 + 1e-9)]
        least[end] = lowest
        cuts[end] = min(([*cuts[start], int(start)] for start in equal), key=lambda found: (len(found), found)) if len(equal) > 1 else [*cuts[equal[0]], int(equal[0])]
        # A start that costs more than the best so far, even without a price, stays behind for good.
        starts = np.append(starts[cost <= lowest * (1 + 1e-9)], end)
    return cuts[total]


def volume_change_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Levels of each sensor's traffic by the hour and by the day: one row per segment between lasting changes.

    Events are counted per sensor and hour or day; hours and days without any
    count as 0.  What one task holds is a series of counts, whatever the traffic.
    """
    ship_package(spark)
    events = distinct_events(read_table(spark, base_dir, "dns_events"), "sensor_id", F.unix_micros("ts").alias("t"))
    steps = F.explode(F.create_map(F.lit("hour"), F.lit(HOUR), F.lit("day"), F.lit(DAY))).alias("step", "micros")
    counted = events.select("sensor_id", F.floor(F.col("t") / HOUR).alias("hour")).groupBy("sensor_id", "hour").agg(F.count("*").alias("n"))
    counted = counted.select("sensor_id", "hour", "n", steps).groupBy("sensor_id", "step", "micros", F.floor(F.col("hour") * HOUR / F.col("micros")).alias("at")).agg(F.sum("n").alias("n"))
    span = read_table(spark, base_dir, "dns_events").agg(F.min(F.unix_micros("ts")).alias("first"), F.max(F.unix_micros("ts")).alias("last")).first()
    series = counted.groupBy("sensor_id", "step", "micros").agg(F.collect_list("at").alias("at"), F.collect_list("n").alias("n"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for sensor, step, micros, at, n in batch.itertuples(index=False):
                first = span["first"] // micros
                counts = np.zeros(span["last"] // micros - first + 1, np.int64)
                counts[np.asarray(at) - first] = n
                starts, before = best_segments(counts), None
                for seq, (start, end) in enumerate(zip(starts, [*starts[1:], len(counts)]), 1):
                    mean = float(counts[start:end].mean())
                    borders = [pd.Timestamp((first + place) * micros * 1000, tz="UTC") for place in (start, end)]
                    rows.append((sensor, step, seq, *borders, mean, None if before is None else mean - before))
                    before = mean
            yield pd.DataFrame(rows, columns=["sensor_id", "step", "seq", "segment_start", "segment_end", "mean", "change"])

    return series.mapInPandas(cut, SEGMENT_SCHEMA)


# The beats stated in SQL (DuckDB dialect) over the table ``dns_events``, by comparing all pairs of beats.
BEACONING_SOURCES_SQL = f"""
WITH {EVENTS_CTE},
b AS (SELECT DISTINCT src_ip, epoch_us(ts) // 60000000 AS m FROM e WHERE NOT is_response AND src_ip IS NOT NULL),
s AS (SELECT src_ip, count(*) AS beats, max(m) - min(m) + 1 AS span FROM b GROUP BY src_ip HAVING count(*) >= 10),
h AS (
  SELECT x.src_ip, y.m - x.m AS period, count(*) AS hits
  FROM b x JOIN b y ON x.src_ip = y.src_ip AND y.m > x.m AND y.m <= x.m + 1440 GROUP BY ALL),
t AS (SELECT *, row_number() OVER (PARTITION BY src_ip ORDER BY hits DESC, period) AS r FROM h)
SELECT s.src_ip, beats, CAST(period AS INTEGER) AS period, coalesce(hits, 0) AS hits,
       coalesce(hits, 0) / (beats - 1) AS strength, beats / span AS activity
FROM s LEFT JOIN t ON s.src_ip = t.src_ip AND r = 1
"""
