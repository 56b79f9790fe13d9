"""Per-source and per-sensor behaviour jobs over the event feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from darkq.operators.dims import broadcast_if_small
from darkq.operators.feed import chunk_start, distinct_events, spread, task_count, utc_day, utc_hour, with_name
from darkq.plans.sql_common import EVENTS_CTE
from darkq.sources.tables import read_table


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "dns_events")


def _named(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    return with_name(distinct_events(_events(spark, base_dir), "qname", *columns)).drop("qname")


def source_first_last_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last capture time, active UTC days, events and last arrival per source.

    Two pre-aggregated levels, (source, day) then source, so a busy source
    is a handful of partial rows per task at each level.
    """
    events = distinct_events(_events(spark, base_dir), "src_ip", "ts", "received_at").where(
        F.col("src_ip").isNotNull()
    )
    daily = events.groupBy("src_ip", utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max("received_at").alias("last_received"),
    )
    return daily.groupBy("src_ip").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("days"),
        F.sum("n").alias("events"),
        F.max("last_received").alias("last_received"),
    )


def new_sources_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day, sources seen for the first time, returning sources and events of new ones."""
    events = distinct_events(_events(spark, base_dir), "src_ip", "ts")
    daily = (
        events.where(F.col("src_ip").isNotNull())
        .groupBy("src_ip", utc_day(F.col("ts")).alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    first = daily.withColumn("first_day", F.min("day").over(Window.partitionBy("src_ip")))
    is_new = F.col("day") == F.col("first_day")
    per_day = first.groupBy("day").agg(
        F.count(F.when(is_new, 1)).alias("new_sources"),
        F.count(F.when(~is_new, 1)).alias("returning"),
        F.coalesce(F.sum(F.when(is_new, F.col("n"))), F.lit(0)).cast("bigint").alias("events_new"),
    )
    # Days whose events all lack a source still appear, with zero counts.
    all_days = events.select(utc_day(F.col("ts")).alias("day")).distinct()
    return all_days.join(per_day, "day", "left").select(
        "day",
        F.coalesce("new_sources", F.lit(0)).cast("bigint").alias("new_sources"),
        F.coalesce("returning", F.lit(0)).cast("bigint").alias("returning"),
        F.coalesce("events_new", F.lit(0)).cast("bigint").alias("events_new"),
    )


def source_sessions(spark: SparkSession, base_dir: str, gap_minutes: float = 30.0) -> DataFrame:
    """Split each source's events into sessions separated by at least ``gap`` of silence.

    No event is sorted.  Time is cut into chunks one gap long; two events
    of the same chunk are less than a gap apart, so a chunk never holds a
    session break and a source's events in one chunk collapse to a single
    (first, last) segment by plain aggregation.  Only those segments, at
    most one per active chunk of a source, are ordered to chain chunks
    into sessions.  Distinct targets are pre-aggregated per chunk before
    the final count, so a source holding a third of all events is still
    spread over many (source, chunk, target) cells.
    """
    gap_us = int(gap_minutes * 60 * 1_000_000)
    if gap_us <= 0:
        raise ValueError(f"gap must be positive, got {gap_minutes} minutes")
    events = distinct_events(_events(spark, base_dir), "src_ip", "ts", "dst_ip").where(
        F.col("src_ip").isNotNull()
    )
    micros = F.unix_micros("ts")
    # One aggregate to (chunk, target) cells feeds both the segment bounds
    # and the distinct targets.
    cells = events.groupBy("src_ip", chunk_start(micros, gap_us).alias("chunk"), "dst_ip").agg(
        F.min(micros).alias("t0"), F.max(micros).alias("t1"), F.count(F.lit(1)).alias("n")
    )
    segments = cells.groupBy("src_ip", "chunk").agg(F.min("t0").alias("seg_start"), F.max("t1").alias("seg_end"))
    by_source = Window.partitionBy("src_ip").orderBy("seg_start")
    joins_previous = (F.col("seg_start") - F.lag("seg_end").over(by_source)) < gap_us
    chained = segments.withColumn(
        "new", (~F.coalesce(joins_previous, F.lit(False))).cast("int")
    ).withColumn("seq", F.sum("new").over(by_source.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    sessions = (
        cells.join(chained.select("src_ip", "chunk", "seq"), ["src_ip", "chunk"])
        .groupBy("src_ip", "seq")
        .agg(
            F.min("t0").alias("start_us"),
            F.max("t1").alias("end_us"),
            F.sum("n").alias("events"),
            F.count_distinct("dst_ip").alias("targets"),
        )
    )
    return sessions.select(
        "src_ip",
        F.col("seq").cast("int").alias("seq"),
        F.timestamp_micros("start_us").alias("session_start"),
        F.timestamp_micros("end_us").alias("session_end"),
        F.col("events").cast("bigint").alias("events"),
        "targets",
    )


# Parts that the events of one task come in, so that tasks get about as many.
PARTS_PER_TASK = 64


def source_profile_frame(events: DataFrame, total: int) -> DataFrame:
    """One behaviour row per non-NULL source from at most ``total`` distinct named events.

    Each event is counted under its value of every trait.  Events come dealt out
    by ``part``: equal values are summed inside each part first, so that a busy
    source does not fill a task, and then over all parts.
    """
    flags = [F.col("is_response"), (F.col("dst_port") == 5353) | (F.col("src_port") == 5353), F.col("transport") == "tcp"]
    traits = {
        "name": F.col("name"),
        "qtype": F.col("qtype"),
        "target": F.col("dst_ip"),
        "sensor": F.col("sensor_id"),
        "hour": chunk_start(F.unix_micros("ts"), 3_600_000_000),
        "flags": F.concat(*[F.coalesce(flag.cast("int").cast("string"), F.lit("-")) for flag in flags]),
    }
    values = F.posexplode(F.array(*[value.cast("string") for value in traits.values()])).alias("trait", "value")
    keys = ["src_ip", "trait", "value"]
    span = [F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")]
    seen = events.where(F.col("src_ip").isNotNull()).select("part", "src_ip", F.col("ts").alias("first_ts"), F.col("ts").alias("last_ts"), values)
    parts = seen.groupBy("part", *keys).agg(F.count(F.lit(1)).alias("n"), *span).drop("part")
    counts = spread(parts, total, *keys).groupBy(*keys).agg(F.sum("n").alias("n"), *span)

    def number(trait: str, where: Column | None = None) -> Column:
        """Events of the trait, or those for which ``where`` holds; 0 if there are none."""
        of_trait = F.col("trait") == list(traits).index(trait)
        return F.coalesce(F.sum(F.when(of_trait if where is None else of_trait & where, F.col("n"))), F.lit(0))

    def distinct(trait: str) -> Column:
        return F.count(F.when(F.col("trait") == list(traits).index(trait), F.col("value")))

    def flag_share(place: int) -> Column:
        flag = F.substring("value", place, 1)
        return F.try_divide(number("flags", flag == "1"), number("flags", flag != "-"))

    letters = F.sum(F.when(F.col("trait") == list(traits).index("name"), F.length("value") * F.col("n")))
    return counts.groupBy("src_ip").agg(
        number("flags").alias("events"),
        distinct("name").alias("names"),
        distinct("qtype").alias("qtypes"),
        distinct("target").alias("targets"),
        distinct("sensor").alias("sensors"),
        flag_share(1).alias("response_share"),
        F.try_divide(number("qtype", F.col("value") == "255"), number("flags")).alias("any_share"),
        flag_share(2).alias("mdns_share"),
        flag_share(3).alias("tcp_share"),
        F.try_divide(letters, number("name", F.col("value").isNotNull())).alias("mean_name_len"),
        *span,
        distinct("hour").alias("active_hours"),
    )


PROFILE_COLUMNS = (
    "qname",
    "src_ip",
    "qtype",
    "dst_ip",
    "sensor_id",
    "is_response",
    "dst_port",
    "src_port",
    "transport",
    "ts",
)


def source_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume, spread over names, types, targets and sensors, shares and activity per source."""
    feed = _events(spark, base_dir)
    total = feed.count()
    part = F.pmod(F.xxhash64("event_id"), F.lit(PARTS_PER_TASK * task_count(spark, total)))
    events = distinct_events(spread(feed.withColumn("part", part), total, "part"), "part", *PROFILE_COLUMNS)
    return source_profile_frame(with_name(events).drop("qname"), total)


def backscatter_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sources sending DNS responses into the telescope, and what they answer."""
    named = _named(spark, base_dir, "src_ip", "is_response", "dst_ip", "rcode", "ts").where(
        F.col("src_ip").isNotNull()
    )
    resp = F.col("is_response")
    per_source = named.groupBy("src_ip").agg(
        F.count(F.when(resp, 1)).alias("responses"),
        F.count_distinct(F.when(resp, F.col("dst_ip"))).alias("targets"),
        F.count_distinct(F.when(resp, F.col("name"))).alias("names"),
        F.count_distinct(F.when(resp, F.col("rcode"))).alias("rcodes"),
        F.min(F.when(resp, F.col("ts"))).alias("first_ts"),
        F.max(F.when(resp, F.col("ts"))).alias("last_ts"),
        F.count(F.lit(1)).alias("all_events"),
    )
    return per_source.where(F.col("responses") > 0).select(
        "src_ip",
        "responses",
        "targets",
        "names",
        "rcodes",
        "first_ts",
        "last_ts",
        (F.col("responses") / F.col("all_events")).alias("share"),
    )


def scanner_frame(events: DataFrame, min_targets: int = 100) -> DataFrame:
    """Sources that queried at least ``min_targets`` telescope addresses in one UTC hour."""
    queries = events.where(~F.col("is_response") & F.col("src_ip").isNotNull())
    hourly = queries.groupBy("src_ip", utc_hour(F.col("ts")).alias("hour")).agg(
        F.count_distinct("dst_ip").alias("targets"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("sensor_id").alias("sensors"),
    )
    return hourly.where(F.col("targets") >= min_targets)


def nxdomain_ratio_per_source(spark: SparkSession, base_dir: str, min_responses: int = 10) -> DataFrame:
    """Share of NXDOMAIN answers (rcode 3) in the backscatter of each source with enough of it."""
    answers = distinct_events(_events(spark, base_dir), "src_ip", "is_response", "rcode").where(
        F.col("is_response") & F.col("src_ip").isNotNull()
    )
    counted = answers.groupBy("src_ip").agg(
        F.count(F.lit(1)).alias("responses"), F.count(F.when(F.col("rcode") == 3, 1)).alias("nxdomain")
    )
    return counted.where(F.col("responses") >= min_responses).withColumn("ratio", F.col("nxdomain") / F.col("responses"))


def scanner_sources(spark: SparkSession, base_dir: str, min_targets: int = 100) -> DataFrame:
    """Sources probing many telescope addresses within one UTC hour."""
    events = distinct_events(_events(spark, base_dir), "src_ip", "ts", "dst_ip", "sensor_id", "is_response")
    return scanner_frame(events, min_targets)


def mdns_leakage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Multicast DNS (port 5353) traffic per source, NULL source its own group."""
    named = _named(spark, base_dir, "src_ip", "src_port", "dst_port", "is_response").where(
        (F.col("src_port") == 5353) | (F.col("dst_port") == 5353)
    )
    local = F.col("name").endswith(".local") | (F.col("name") == "local")
    return named.groupBy("src_ip").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(local, 1)).alias("local_names"),
        F.count_distinct("name").alias("names"),
        F.count(F.when(F.col("is_response"), 1)).alias("responses"),
    )


def chaos_probes(spark: SparkSession, base_dir: str) -> DataFrame:
    """CHAOS-class (qclass 3) probes such as server-version queries, per source and name."""
    named = _named(spark, base_dir, "src_ip", "qclass", "is_response", "ts").where(F.col("qclass") == 3)
    return named.groupBy("src_ip", "name").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(~F.col("is_response"), 1)).alias("queries"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def parent_name(name):
    """The name without its leftmost label; '' for a single-label name."""
    return F.when(F.col(name).contains("."), F.expr(f"substr({name}, instr({name}, '.') + 1)")).otherwise(F.lit(""))


def tunnel_suspects(spark: SparkSession, base_dir: str, min_label: int = 40, min_name: int = 100) -> DataFrame:
    """Sources sending unusually long names or labels, per parent name."""
    named = _named(spark, base_dir, "src_ip").where(F.col("src_ip").isNotNull())
    long_label = F.col("name").rlike(f"[^.]{{{int(min_label)},}}")
    long_name = F.length("name") >= min_name
    suspects = named.where(long_label | long_name).withColumn("parent", parent_name("name"))
    return suspects.groupBy("src_ip", "parent").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("name").alias("names"),
        F.max(F.length("name")).cast("int").alias("max_len"),
    )


def random_subdomain_names(spark: SparkSession, base_dir: str, min_children: int = 50) -> DataFrame:
    """Parent names queried under many distinct one-level child labels."""
    named = _named(spark, base_dir, "src_ip")
    three_labels = (F.length("name") - F.length(F.regexp_replace("name", r"\.", ""))) >= 2
    split = named.where(three_labels).select(
        F.substring_index("name", ".", 1).alias("child"),
        parent_name("name").alias("parent"),
        "src_ip",
    )
    per_parent = split.groupBy("parent").agg(
        F.count_distinct("child").alias("children"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("src_ip").alias("sources"),
        F.max(F.length("child")).cast("int").alias("max_child_len"),
    )
    return per_parent.where(F.col("children") >= min_children)


def suffix_rollup(spark: SparkSession, base_dir: str, max_depth: int = 3) -> DataFrame:
    """Events, names and sources per name suffix of 1..max_depth labels."""
    named = _named(spark, base_dir, "src_ip").where(F.col("name") != "")
    named = named.groupBy("name", "src_ip").agg(F.count(F.lit(1)).alias("n"))
    labels = F.size(F.split("name", r"\.", -1))
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(labels, F.lit(int(max_depth)))),
        lambda d: F.struct(d.alias("depth"), F.call_function("substring_index", F.col("name"), F.lit("."), -d).alias("suffix")),
    )
    exploded = named.select("name", "src_ip", "n", F.explode(suffixes).alias("s")).select(
        "name", "src_ip", "n", F.col("s.suffix").alias("suffix"), F.col("s.depth").alias("depth")
    )
    return exploded.groupBy("suffix", "depth").agg(
        F.sum("n").alias("events"),
        F.count_distinct("name").alias("names"),
        F.count_distinct("src_ip").alias("sources"),
    ).select("suffix", F.col("depth").cast("int"), "events", "names", "sources")


def resolver_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events from known public resolvers per operator and UTC day."""
    resolvers = broadcast_if_small(read_table(spark, base_dir, "resolver_list").select(F.col("ip").alias("src_ip"), "operator"))
    # Few events come from resolvers, so copies are removed after the join.
    events = _events(spark, base_dir).select("event_id", "src_ip", "ts", "is_response")
    matched = events.join(resolvers, "src_ip").distinct()
    return matched.groupBy("operator", utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("src_ip").alias("resolvers"),
        F.count(F.when(F.col("is_response"), 1)).alias("responses"),
    )


def popular_name_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day, the share of events asking for a listed popular name or a name below one.

    Names are counted per day first; each distinct (day, name) is expanded
    to its dot suffixes and matched against the list, so the list join
    sees distinct names, not events.
    """
    named = _named(spark, base_dir, "ts")
    per_name = named.groupBy(utc_day(F.col("ts")).alias("day"), "name").agg(F.count(F.lit(1)).alias("n"))
    labels = F.size(F.split("name", r"\.", -1))
    suffixes = F.transform(F.sequence(F.lit(1), labels), lambda d: F.call_function("substring_index", F.col("name"), F.lit("."), -d))
    candidates = per_name.select("day", "name", "n", F.explode(suffixes).alias("suffix"))
    popular = broadcast_if_small(read_table(spark, base_dir, "popular_names").select("rank", F.col("name").alias("suffix")))
    best = (
        candidates.join(popular, "suffix")
        .groupBy("day", "name")
        .agg(F.min("rank").alias("best_rank"))
    )
    scored = per_name.join(best, ["day", "name"], "left")
    return scored.groupBy("day").agg(
        F.sum("n").alias("events"),
        F.coalesce(F.sum(F.when(F.col("best_rank").isNotNull(), F.col("n"))), F.lit(0)).alias("popular"),
        F.min("best_rank").alias("top_rank"),
    ).select(
        "day",
        F.col("events").cast("bigint"),
        F.col("popular").cast("bigint"),
        (F.col("popular") / F.col("events")).alias("share"),
        "top_rank",
    )


def sensor_source_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per pair of sensors: shared sources, union size and Jaccard similarity.

    No pair is emitted per source: sources are grouped by the exact set of
    sensors that saw them, and pairs are expanded per distinct set, whose
    count depends on the sensors, not on the traffic.
    """
    pairs = (
        distinct_events(_events(spark, base_dir), "src_ip", "sensor_id")
        .where(F.col("src_ip").isNotNull())
        .select("src_ip", "sensor_id")
        .distinct()
    )
    sizes = pairs.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("size"))
    sets = pairs.groupBy("src_ip").agg(F.array_sort(F.collect_set("sensor_id")).alias("sensors"))
    by_set = sets.groupBy("sensors").agg(F.count(F.lit(1)).alias("sources"))
    expanded = by_set.select(
        "sources", F.posexplode("sensors").alias("i", "a"), "sensors"
    ).select("sources", "a", F.explode(F.slice("sensors", F.col("i") + 2, F.size("sensors"))).alias("b"))
    shared = expanded.groupBy("a", "b").agg(F.sum("sources").alias("shared"))
    sa = sizes.select(F.col("sensor_id").alias("a"), F.col("size").alias("size_a"))
    sb = sizes.select(F.col("sensor_id").alias("b"), F.col("size").alias("size_b"))
    joined = shared.join(sa, "a").join(sb, "b")
    union = F.col("size_a") + F.col("size_b") - F.col("shared")
    return joined.select(
        F.col("a").alias("sensor_a"),
        F.col("b").alias("sensor_b"),
        F.col("shared").cast("bigint"),
        union.cast("bigint").alias("union_size"),
        (F.col("shared") / union).alias("jaccard"),
    )


def hourly_volume_anomalies(spark: SparkSession, base_dir: str, min_z: float = 4.0) -> DataFrame:
    """Sensor hours whose event count is at least ``min_z`` standard deviations above the sensor mean."""
    events = distinct_events(_events(spark, base_dir), "sensor_id", "ts", "src_ip")
    keyed = events.select("sensor_id", utc_hour(F.col("ts")).alias("hour"), "src_ip")
    per_source = keyed.groupBy("sensor_id", "hour", "src_ip").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.when(F.col("src_ip").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("src_ip").alias("ip"))))
    hourly = per_source.groupBy("sensor_id", "hour").agg(
        F.sum("n").cast("bigint").alias("events"), best.getField("ip").alias("top_source")
    )
    per_sensor = Window.partitionBy("sensor_id")
    stats = hourly.withColumn("mean", F.avg("events").over(per_sensor)).withColumn(
        "sd", F.stddev_pop("events").over(per_sensor)
    )
    scored = stats.where(F.col("sd") > 0).withColumn("z", (F.col("events") - F.col("mean")) / F.col("sd"))
    return scored.where(F.col("z") >= min_z).select("sensor_id", "hour", "events", "mean", "sd", "z", "top_source")


def sensor_coverage_gaps(spark: SparkSession, base_dir: str, min_gap_minutes: float = 60.0) -> DataFrame:
    """Silent periods of at least ``min_gap`` within each sensor's active span.

    No gap of ``min_gap`` fits inside a time chunk of that length, so only
    the first and last event of each (sensor, chunk) matter; the sort runs
    over those few rows per sensor, never over all of its events.  Copies of
    an event do not change them and are left in.
    """
    gap_us = int(min_gap_minutes * 60 * 1_000_000)
    events = _events(spark, base_dir).select("sensor_id", F.unix_micros("ts").alias("t"))
    # The open end of an active sensor's span: the latest capture time seen.
    latest = events.agg(F.max("t").alias("latest"))
    sensors = read_table(spark, base_dir, "sensors").select(
        "sensor_id", F.unix_micros("started_at").alias("span_start"), F.unix_micros("retired_at").alias("retired")
    )
    latest_value = latest.collect()[0]["latest"]
    spans = sensors.select(
        "sensor_id",
        "span_start",
        F.coalesce(F.col("retired"), F.lit(latest_value).cast("bigint")).alias("span_end"),
    )
    # A sensor that retired before it started, or starts after the latest event, has no active span.
    spans = broadcast_if_small(spans.where("span_start <= span_end"))
    inside = events.join(spans, "sensor_id").where(
        (F.col("t") >= F.col("span_start")) & (F.col("t") <= F.col("span_end"))
    )
    chunks = inside.groupBy("sensor_id", chunk_start(F.col("t"), gap_us).alias("chunk")).agg(
        F.min("t").alias("first"), F.max("t").alias("last")
    )
    # Span borders act as zero-length chunks at each end.
    borders = spans.select(
        "sensor_id", F.col("span_start").alias("first"), F.col("span_start").alias("last")
    ).unionByName(spans.select("sensor_id", F.col("span_end").alias("first"), F.col("span_end").alias("last")))
    points = chunks.select("sensor_id", "first", "last").unionByName(borders)
    ordered = Window.partitionBy("sensor_id").orderBy("first", "last")
    gaps = points.withColumn("prev_last", F.lag("last").over(ordered)).where(
        F.col("prev_last").isNotNull() & ((F.col("first") - F.col("prev_last")) >= gap_us)
    )
    return gaps.select(
        "sensor_id",
        F.timestamp_micros("prev_last").alias("gap_start"),
        F.timestamp_micros("first").alias("gap_end"),
        F.floor((F.col("first") - F.col("prev_last")) / 1_000_000).cast("bigint").alias("seconds"),
    )


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect) over the input tables.
# ---------------------------------------------------------------------------

_PARENT_SQL = "CASE WHEN contains(name, '.') THEN substr(name, strpos(name, '.') + 1) ELSE '' END"

SOURCE_FIRST_LAST_SEEN_SQL = f"""
WITH {EVENTS_CTE}
SELECT src_ip, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT day) AS days, count(*) AS events,
       max(received_at) AS last_received
FROM e WHERE src_ip IS NOT NULL GROUP BY src_ip
"""

NEW_SOURCES_PER_DAY_SQL = f"""
WITH {EVENTS_CTE},
sd AS (SELECT src_ip, day, count(*) AS n FROM e WHERE src_ip IS NOT NULL GROUP BY src_ip, day),
f AS (SELECT src_ip, min(day) AS fd FROM sd GROUP BY src_ip),
a AS (
  SELECT sd.day, count(*) FILTER (WHERE sd.day = f.fd) AS new_sources,
         count(*) FILTER (WHERE sd.day > f.fd) AS again,
         sum(n) FILTER (WHERE sd.day = f.fd) AS events_new
  FROM sd JOIN f USING (src_ip) GROUP BY sd.day),
days AS (SELECT DISTINCT day FROM e)
SELECT days.day, coalesce(new_sources, 0)::BIGINT AS new_sources, coalesce(again, 0)::BIGINT AS "returning",
       coalesce(events_new, 0)::BIGINT AS events_new
FROM days LEFT JOIN a USING (day)
"""

SOURCE_SESSIONS_SQL = f"""
WITH {EVENTS_CTE},
s AS (
  SELECT src_ip, ts, dst_ip,
         CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) >= 1800000000
              THEN 1 ELSE 0 END AS brk
  FROM e WHERE src_ip IS NOT NULL WINDOW w AS (PARTITION BY src_ip ORDER BY ts)),
q AS (SELECT *, sum(brk) OVER (PARTITION BY src_ip ORDER BY ts, brk DESC ROWS UNBOUNDED PRECEDING) AS seq FROM s)
SELECT src_ip, CAST(seq AS INTEGER) AS seq, min(ts) AS session_start, max(ts) AS session_end,
       count(*) AS events, count(DISTINCT dst_ip) AS targets
FROM q GROUP BY src_ip, seq
"""

SOURCE_PROFILE_SQL = f"""
WITH {EVENTS_CTE}
SELECT src_ip, count(*) AS events, count(DISTINCT name) AS names, count(DISTINCT qtype) AS qtypes,
       count(DISTINCT dst_ip) AS targets, count(DISTINCT sensor_id) AS sensors,
       avg(CASE WHEN is_response THEN 1.0 ELSE 0.0 END) AS response_share,
       avg(CASE WHEN qtype = 255 THEN 1.0 ELSE 0.0 END) AS any_share,
       avg(CASE WHEN dst_port = 5353 OR src_port = 5353 THEN 1.0 ELSE 0.0 END) AS mdns_share,
       avg(CASE WHEN transport = 'tcp' THEN 1.0 ELSE 0.0 END) AS tcp_share,
       avg(length(name)) AS mean_name_len, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT hour) AS active_hours
FROM e WHERE src_ip IS NOT NULL GROUP BY src_ip
"""

BACKSCATTER_SOURCES_SQL = f"""
WITH {EVENTS_CTE}
SELECT src_ip, count(*) FILTER (WHERE is_response) AS responses,
       count(DISTINCT dst_ip) FILTER (WHERE is_response) AS targets,
       count(DISTINCT name) FILTER (WHERE is_response) AS names,
       count(DISTINCT rcode) FILTER (WHERE is_response) AS rcodes,
       min(ts) FILTER (WHERE is_response) AS first_ts, max(ts) FILTER (WHERE is_response) AS last_ts,
       CAST(count(*) FILTER (WHERE is_response) AS DOUBLE) / count(*) AS share
FROM e WHERE src_ip IS NOT NULL GROUP BY src_ip HAVING count(*) FILTER (WHERE is_response) > 0
"""

NXDOMAIN_RATIO_PER_SOURCE_SQL = f"""
WITH {EVENTS_CTE}
SELECT src_ip, count(*) AS responses, count(*) FILTER (WHERE rcode = 3) AS nxdomain,
       CAST(count(*) FILTER (WHERE rcode = 3) AS DOUBLE) / count(*) AS ratio
FROM e WHERE is_response AND src_ip IS NOT NULL GROUP BY src_ip HAVING count(*) >= 10
"""

SCANNER_SOURCES_SQL = f"""
WITH {EVENTS_CTE}
SELECT src_ip, hour, count(DISTINCT dst_ip) AS targets, count(*) AS events, count(DISTINCT sensor_id) AS sensors
FROM e WHERE NOT is_response AND src_ip IS NOT NULL
GROUP BY src_ip, hour HAVING count(DISTINCT dst_ip) >= 100
"""

MDNS_LEAKAGE_SQL = f"""
WITH {EVENTS_CTE}
SELECT src_ip, count(*) AS events, count(*) FILTER (WHERE suffix(name, '.local') OR name = 'local') AS local_names,
       count(DISTINCT name) AS names, count(*) FILTER (WHERE is_response) AS responses
FROM e WHERE src_port = 5353 OR dst_port = 5353 GROUP BY src_ip
"""

CHAOS_PROBES_SQL = f"""
WITH {EVENTS_CTE}
SELECT src_ip, name, count(*) AS events, count(*) FILTER (WHERE NOT is_response) AS queries,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM e WHERE qclass = 3 GROUP BY src_ip, name
"""

TUNNEL_SUSPECTS_SQL = f"""
WITH {EVENTS_CTE}
SELECT src_ip, {_PARENT_SQL} AS parent, count(*) AS events, count(DISTINCT name) AS names,
       CAST(max(length(name)) AS INTEGER) AS max_len
FROM e WHERE src_ip IS NOT NULL AND (regexp_matches(name, '[^.]{{40,}}') OR length(name) >= 100)
GROUP BY src_ip, parent
"""

RANDOM_SUBDOMAIN_NAMES_SQL = f"""
WITH {EVENTS_CTE},
s AS (SELECT split_part(name, '.', 1) AS child, {_PARENT_SQL} AS parent, src_ip
      FROM e WHERE length(name) - length(replace(name, '.', '')) >= 2)
SELECT parent, count(DISTINCT child) AS children, count(*) AS events, count(DISTINCT src_ip) AS sources,
       CAST(max(length(child)) AS INTEGER) AS max_child_len
FROM s GROUP BY parent HAVING count(DISTINCT child) >= 50
"""

SUFFIX_ROLLUP_SQL = f"""
WITH {EVENTS_CTE},
p AS (SELECT name, src_ip, string_split(name, '.') AS parts FROM e WHERE name <> ''),
s AS (
  SELECT array_to_string(list_slice(parts, len(parts) - d + 1, len(parts)), '.') AS suffix, d AS depth, name, src_ip
  FROM p, (SELECT unnest([1, 2, 3]) AS d) AS depths WHERE len(parts) >= d)
SELECT suffix, CAST(depth AS INTEGER) AS depth, count(*) AS events, count(DISTINCT name) AS names,
       count(DISTINCT src_ip) AS sources
FROM s GROUP BY suffix, depth
"""

RESOLVER_TRAFFIC_SQL = f"""
WITH {EVENTS_CTE}
SELECT r.operator, e.day, count(*) AS events, count(DISTINCT e.src_ip) AS resolvers,
       count(*) FILTER (WHERE e.is_response) AS responses
FROM e JOIN resolver_list r ON r.ip = e.src_ip GROUP BY r.operator, e.day
"""

POPULAR_NAME_SHARE_SQL = f"""
WITH {EVENTS_CTE},
pn AS (SELECT day, name, count(*) AS n FROM e GROUP BY day, name),
sp AS (SELECT day, name, string_split(name, '.') AS parts FROM pn),
sx AS (
  SELECT day, name, array_to_string(list_slice(parts, i, len(parts)), '.') AS s
  FROM sp, LATERAL (SELECT unnest(generate_series(1, len(parts))) AS i)),
best AS (
  SELECT sx.day, sx.name, min(p.rank) AS br FROM sx JOIN popular_names p ON p.name = sx.s
  GROUP BY sx.day, sx.name)
SELECT day, sum(n)::BIGINT AS events, coalesce(sum(n) FILTER (WHERE br IS NOT NULL), 0)::BIGINT AS popular,
       coalesce(sum(n) FILTER (WHERE br IS NOT NULL), 0) / sum(n) AS share, min(br) AS top_rank
FROM pn LEFT JOIN best USING (day, name) GROUP BY day
"""

SENSOR_SOURCE_OVERLAP_SQL = f"""
WITH {EVENTS_CTE},
ss AS (SELECT DISTINCT sensor_id, src_ip FROM e WHERE src_ip IS NOT NULL),
sz AS (SELECT sensor_id, count(*) AS n FROM ss GROUP BY sensor_id)
SELECT a.sensor_id AS sensor_a, b.sensor_id AS sensor_b, count(*) AS shared,
       (sa.n + sb.n - count(*))::BIGINT AS union_size, count(*) / (sa.n + sb.n - count(*)) AS jaccard
FROM ss a JOIN ss b ON a.src_ip = b.src_ip AND a.sensor_id < b.sensor_id
JOIN sz sa ON sa.sensor_id = a.sensor_id JOIN sz sb ON sb.sensor_id = b.sensor_id
GROUP BY a.sensor_id, b.sensor_id, sa.n, sb.n
"""

HOURLY_VOLUME_ANOMALIES_SQL = f"""
WITH {EVENTS_CTE},
h AS (SELECT sensor_id, hour, count(*) AS events FROM e GROUP BY sensor_id, hour),
st AS (SELECT sensor_id, avg(events) AS mean, stddev_pop(events) AS sd FROM h GROUP BY sensor_id),
t AS (
  SELECT sensor_id, hour, src_ip,
         row_number() OVER (PARTITION BY sensor_id, hour ORDER BY count(*) DESC, src_ip) AS r
  FROM e WHERE src_ip IS NOT NULL GROUP BY sensor_id, hour, src_ip)
SELECT h.sensor_id, h.hour, h.events, st.mean, st.sd, (h.events - st.mean) / st.sd AS z, t.src_ip AS top_source
FROM h JOIN st USING (sensor_id) LEFT JOIN t ON t.sensor_id = h.sensor_id AND t.hour = h.hour AND t.r = 1
WHERE st.sd > 0 AND (h.events - st.mean) / st.sd >= 4
"""

SENSOR_COVERAGE_GAPS_SQL = f"""
WITH {EVENTS_CTE},
sp AS (
  SELECT * FROM (SELECT sensor_id, started_at AS s, coalesce(retired_at, (SELECT max(ts) FROM e)) AS t FROM sensors)
  WHERE s <= t),
pts AS (
  SELECT sp.sensor_id, e.ts FROM e JOIN sp ON e.sensor_id = sp.sensor_id AND e.ts >= sp.s AND e.ts <= sp.t
  UNION ALL SELECT sensor_id, s FROM sp
  UNION ALL SELECT sensor_id, t FROM sp),
g AS (SELECT sensor_id, lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts) AS gs, ts AS ge FROM pts)
SELECT sensor_id, gs AS gap_start, ge AS gap_end,
       CAST(floor((epoch_us(ge) - epoch_us(gs)) / 1e6) AS BIGINT) AS seconds
FROM g WHERE gs IS NOT NULL AND epoch_us(ge) - epoch_us(gs) >= 3600000000
"""
