"""Finding and removing personal data, and terms that give it away.

Patterns find e-mail and IP addresses, card and phone numbers.  Each value found
is a protected entity, however seldom it occurs.  Over the whole corpus it is
counted in how many texts a term stands near an entity and in how many it stands
anywhere.  The disclosure of an entity by a term is their pointwise mutual
information over the entity's own information content: 0 if the term says nothing,
near 1 if it only ever comes with the entity.  Terms above a threshold are generalised to their first letter in every
text that holds the entity.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from darkq.llm.arrays import running_starts
from darkq.operators.dims import broadcast_if_small
from darkq.session import shared_dir
from darkq.sources.tables import read_table

_WORD = r"[\p{L}\p{N}]"
_NEAR_CHARS = 120
# So many texts, with the entity as often as anywhere, are added to those that hold a term.
_PRIOR_TEXTS = 0.5
_OPEN, _CLOSE, _OTHER = "\x01", "\x02", "\x03"


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: ``hint`` is in every text that has any, ``digits`` bounds the number of digits."""

    name: str
    hint: str
    pattern: str
    digits: tuple[int, int] | None = None

    def valid(self, value: Column) -> Column:
        """Whether a match of the pattern is such data."""
        if self.name == "ip":
            return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$")
        if self.digits is None:
            return F.lit(True)
        digits = F.regexp_replace(value, "[^0-9]", "")
        fits = F.length(digits).between(*self.digits)
        return fits & F.call_function("luhn_check", digits) if self.name == "card" else fits


# Possessive repeats, and starts only where a run of characters begins, keep the time in proportion to the text.
KINDS = (
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    Kind("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){15}", r"[0-9](?:[\x20-]?[0-9])++", (16, 19)),
    Kind("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", (8, 15)),
)


def _segments(text: Column, pattern: Column) -> Column:
    """The text cut around each match: every second entry is one."""
    either = f"[{_OPEN}{_CLOSE}]"
    marked = F.split(F.regexp_replace(text, pattern, F.lit(f"{_OPEN}$0{_CLOSE}")), either)
    # A text that holds the marks itself is cut without them, by a second search.
    found, between = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern)
    cut = F.transform(between, lambda part, i: F.when(i < F.size(found), F.array(part, F.get(found, i))).otherwise(F.array(part)))
    return F.when(text.rlike(either), F.flatten(cut)).otherwise(marked)


def _with_spans(rows: DataFrame, name: str, segments: Column, valid) -> DataFrame:
    """Add ``name``, the matches among ``segments`` as (start, end, value, before, after), in code points."""
    own = f"_{name}"
    rows = rows.withColumn(own, F.coalesce(segments, F.array().cast("array<string>")))
    rows = rows.withColumn(f"{own}_starts", running_starts(F.transform(own, lambda s: F.length(s).cast("long"))))
    spans = F.transform(
        F.filter(F.sequence(F.lit(0), F.size(own)), lambda i: (i % 2 == 1) & (i < F.size(own)) & F.coalesce(valid(F.get(own, i)), F.lit(False))),
        lambda i: F.struct(
            F.get(f"{own}_starts", i).alias("start"),
            (F.get(f"{own}_starts", i) + F.length(F.get(own, i))).alias("end"),
            F.get(own, i).alias("value"),
            F.right(F.get(own, i - 1), F.lit(_NEAR_CHARS)).alias("before"),
            F.left(F.get(own, i + 1), F.lit(_NEAR_CHARS)).alias("after"),
        ),
    )
    return rows.withColumn(name, spans).drop(own, f"{own}_starts")


def _found(rows: DataFrame) -> DataFrame:
    """Add a column of spans for each kind to rows with a column text."""
    for kind in KINDS:
        rows = _with_spans(rows, kind.name, F.when(F.col("text").rlike(kind.hint), _segments(F.col("text"), F.lit(kind.pattern))), kind.valid)
    return rows


def _replaced(text: Column, kind: Kind, value) -> Column:
    """``text`` with ``value(match)`` in place of each match of a kind."""
    return F.array_join(F.transform(_segments(text, F.lit(kind.pattern)), lambda s, i: F.when((i % 2 == 1) & kind.valid(s), value(s)).otherwise(s)), "")


def _mentions(texts: DataFrame) -> DataFrame:
    """(text_key, entity, terms) of each entity in each text."""
    term = rf"(?<!{_WORD})\p{{L}}{_WORD}+"
    spans = F.concat(*[F.transform(kind.name, lambda s: F.struct(F.concat(F.lit(f"{kind.name}:"), F.lower(s["value"])).alias("entity"), s["before"], s["after"])) for kind in KINDS])
    rows = _found(texts).select("text_key", F.explode(spans).alias("s"))
    # The far ends of a window may cut a word, so the words there are left out, and so are the parts of other addresses.
    near = F.lower(F.concat(F.regexp_replace("s.before", rf"^{_WORD}+", ""), F.lit(" . "), F.regexp_replace("s.after", rf"{_WORD}+$", "")))
    near = F.regexp_replace(near, F.lit(KINDS[0].pattern), F.lit(" "))
    return rows.select("text_key", "s.entity", F.array_distinct(F.regexp_extract_all(near, F.lit(term), F.lit(0))).alias("terms"))


def disclosing_terms(texts: DataFrame, threshold: float = 0.9) -> DataFrame:
    """(text_key, terms): for texts that hold personal data, the terms that disclose it.

    ``texts`` has text_key and text, not null.  Copies of a text count once.
    The share of a term's texts that hold the entity is smoothed towards the
    entity's share of all texts, so that few texts are weaker evidence than many.
    """
    spark, work = texts.sparkSession, shared_dir(texts.sparkSession, "privacy")
    _mentions(texts).write.parquet(f"{work}/mentions")
    mentions = spark.read.parquet(f"{work}/mentions")
    near = mentions.select("entity", "text_key", F.explode("terms").alias("term")).distinct()
    near.groupBy("entity", "term").agg(F.count("*").alias("together")).write.parquet(f"{work}/pairs")
    pairs = spark.read.parquet(f"{work}/pairs")
    texts.groupBy("text_key").agg(F.count("*").alias("copies")).write.parquet(f"{work}/copies")
    copies = spark.read.parquet(f"{work}/copies")
    weighed = texts.join(broadcast_if_small(copies.where("copies > 1")), "text_key", "left")
    words = weighed.select(F.explode(F.array_distinct(F.split(F.lower("text"), rf"[^\p{{L}}\p{{N}}]+"))).alias("term"), (1 / F.coalesce("copies", F.lit(1))).alias("weight"))
    anywhere = words.join(broadcast_if_small(pairs.select("term").distinct()), "term", "left_semi").groupBy("term").agg(F.round(F.sum("weight")).alias("texts"))
    held = mentions.select("entity", "text_key").distinct()
    chance = F.col("held") / F.lit(max(copies.count(), 1))
    share = (F.col("together") + _PRIOR_TEXTS * chance) / (F.greatest("texts", "together") + _PRIOR_TEXTS)
    disclosed = pairs.join(anywhere, "term").join(held.groupBy("entity").agg(F.count("*").alias("held")), "entity")
    disclosed = disclosed.where((chance < 1) & (F.log(share / chance) >= -threshold * F.log(chance))).select("entity", "term")
    return held.join(disclosed, "entity").groupBy("text_key").agg(F.sort_array(F.collect_set("term")).alias("terms"))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with one array of (start, end) per kind, and term, the spans of disclosing terms.

    Adds email, ip, card, phone, term and sanitised, the text with each
    find replaced; earlier columns of these names are dropped.  Positions count
    code points, ends are exclusive.  A null text is empty: it has no finds and its
    sanitised text is null.  Repeated rows stay.
    """
    names = [kind.name for kind in KINDS]
    kept = documents.drop(*names, "term", "sanitised")
    columns = [F.col(c).alias(f"c{i}") for i, c in enumerate(kept.columns)]
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = kept.select(*columns, text.alias("text"), F.xxhash64(text).alias("text_key"))
    terms = disclosing_terms(rows.select("text_key", "text")).checkpoint()
    rows = _found(rows.join(broadcast_if_small(terms), "text_key", "left"))
    # A mark put in place of a find is no term.
    marks = rf"(?!(?<=\[)(?:{'|'.join(names)})\])"
    pattern = F.concat(F.lit(rf"(?iu)(?<!{_WORD}){marks}(?:"), F.array_join("terms", "|"), F.lit(rf")(?!{_WORD})"))
    rows = rows.withColumn("hidden", F.when(F.col("terms").isNotNull(), F.col("text")))
    for kind in KINDS:
        blank = _replaced(F.col("hidden"), kind, lambda s: F.repeat(F.lit(_OTHER), F.length(s)))
        rows = rows.withColumn("hidden", F.when(F.size(kind.name) > 0, blank).otherwise(F.col("hidden")))
    rows = _with_spans(rows, "term", _segments(F.col("hidden"), pattern), lambda _: F.lit(True))

    for kind in KINDS:
        marked = _replaced(F.col("text"), kind, lambda _, mark=f"[{kind.name}]": F.lit(mark))
        rows = rows.withColumn("text", F.when(F.size(kind.name) > 0, marked).otherwise(F.col("text")))
    parts = F.transform(_segments(F.col("text"), pattern), lambda s, i: F.when(i % 2 == 1, F.concat(F.left(s, F.lit(1)), F.lit("."))).otherwise(s))
    rows = rows.withColumn("text", F.when(F.size("term") > 0, F.array_join(parts, "")).otherwise(F.col("text")))
    spans = [F.transform(name, lambda s: F.struct(s["start"], s["end"])).alias(name) for name in [*names, "term"]]
    original = F.col(f"c{kept.columns.index('text')}")
    return rows.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(kept.columns)], *spans, F.when(original.isNotNull(), F.col("text")).alias("sanitised"))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans."""
    names = [kind.name for kind in KINDS]
    found = find_personal_data(read_table(spark, base_dir, "documents").select("doc_id", "text"))

    def listed(kinds: list[str]) -> Column:
        each = [F.transform(k, lambda s: F.concat_ws(":", F.lit(k), s["start"].cast("string"), s["end"].cast("string"))) for k in kinds]
        return F.array_join(F.concat(*each), ",")

    return found.select(
        "doc_id",
        *[F.size(name).cast("long").alias(f"n_{name}") for name in names],
        F.sha2(listed(names), 256).alias("base_sha256"),
        listed([*names, "term"]).alias("spans"),
    )
