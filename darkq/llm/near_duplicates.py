"""Near-duplicate documents by consistent weighted sampling over TF-IDF shingles.

1. Document frequencies of word shingles are counted over all documents in a
   table of hashed cells whose size does not depend on the corpus.
2. Improved consistent weighted sampling (Ioffe, 2010) draws samples from each
   document's weighted shingles.  Two documents draw the same sample with a
   probability equal to their weighted Jaccard similarity.  The same draws with
   all weights at 1 do so for the plain one, so that a large group, whose
   shingles are common and weigh little, is found like a small one.
3. Bands of samples put similar documents into common buckets.  A bucket first
   tests its members against a few pivots, among them the member nearest to the
   bucket's commonest samples, which joins most of a large group at once.
4. Candidate pairs are verified by the greater of their exact weighted and plain
   Jaccard similarities, and connected documents form a class.
5. Buckets that still hold several classes compare all their members, block by
   block, until no candidate pair between two classes is left untested.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darkq.llm.chunks import frees_memory, values
from darkq.llm.counting import cell_counts
from darkq.llm.hashing import mix, shingle_hashes, word_hashes
from darkq.operators.dims import broadcast_if_small
from darkq.session import ship_package, shared_dir
from darkq.sources.tables import read_table

CELLS = 1 << 17
COMMON_SHARE = 0.02
BANDS, BAND_SAMPLES = 16, 4
SAMPLES = BANDS * BAND_SAMPLES
PIVOTS = 3
CENTRE_SAMPLE = 32
BLOCK_MEMBERS, BLOCK_CHARS = 1024, 1 << 23
_DRAWS = 1 << 15


@lru_cache(maxsize=1)
def _draws() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Random r, beta and ln c of the sampler per hashed shingle and sample, and ln a for weight 1."""
    rng = np.random.Generator(np.random.PCG64(20_010))
    shape = (_DRAWS, SAMPLES)
    r = rng.gamma(2.0, 1.0, shape).astype(np.float32)
    log_c = np.log(rng.gamma(2.0, 1.0, shape)).astype(np.float32)
    beta = rng.random(shape, np.float32)
    return r, beta, log_c, log_c + r * beta - r


def weighted_shingles(text: str, size: int, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of a text, sorted, and their TF-IDF weights."""
    hashes, counts = np.unique(shingle_hashes(word_hashes(text.lower()), size), return_counts=True)
    return hashes, counts * idf[(hashes % np.uint64(CELLS)).astype(np.int64)]


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """The weighted Jaccard similarity, or the plain one of the distinct shingles if that is greater."""
    _, at_a, at_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][at_a], b[1][at_b]).sum()
    total = a[1].sum() + b[1].sum() - shared
    plain = len(at_a) / max(len(a[0]) + len(b[0]) - len(at_a), 1)
    return max(float(shared / total) if total else 0.0, plain)


def consistent_samples(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Two rows of 64-bit values, one per draw: samples by weight, and those with all weights at 1."""
    r, beta, log_c, unit = _draws()
    best, sample = np.full((2, SAMPLES), np.inf, np.float32), np.zeros((2, SAMPLES), np.uint64)
    each = np.arange(SAMPLES)
    for at in range(0, len(hashes), 1 << 14):
        own, weight = hashes[at : at + (1 << 14)], weights[at : at + (1 << 14)]
        row = (own >> np.uint64(20)).astype(np.int64) % _DRAWS
        log_a = unit[row]
        plain = log_a.argmin(axis=0)
        least_plain = log_a[plain, each]
        steps = np.zeros(0)
        other = np.flatnonzero(weight != 1)
        if len(other):
            own_r, own_beta = r[row[other]], beta[row[other]]
            steps = np.floor(np.log(weight[other]).astype(np.float32)[:, None] / own_r + own_beta)
            log_a[other] = log_c[row[other]] - own_r * (steps - own_beta) - own_r
        pick = log_a.argmin(axis=0) if len(other) else plain
        least = log_a[pick, each]
        step = np.zeros(SAMPLES)
        if len(other):
            where = np.searchsorted(other, pick)
            found = (where < len(other)) & (other[np.minimum(where, len(other) - 1)] == pick)
            step[found] = steps[where[found], each[found]]
        value = mix(own[pick] + step.astype(np.int64).astype(np.uint64) * np.uint64(0xA0761D6478BD642F))
        found, values_found = np.stack([least, least_plain]), np.stack([value, mix(own[plain])])
        better = found < best
        best[better], sample[better] = found[better], values_found[better]
    return sample


def document_idf(spark: SparkSession, texts: DataFrame, size: int = 5) -> np.ndarray:
    """Inverse document frequency of each hashed cell of shingles, over all texts.

    A weight is 1 for shingles in at most ``COMMON_SHARE`` of the documents
    and falls towards the commonest.  The mean load of a cell is taken off
    its count, so that weights behave alike at every corpus size.
    """

    def cells_of(text: str) -> np.ndarray:
        return np.unique(shingle_hashes(word_hashes(text.lower()), size) % np.uint64(CELLS)).astype(np.int64)

    cells, documents = cell_counts(spark, texts, cells_of, CELLS)
    share = np.clip((cells - cells.mean()) / max(documents, 1), COMMON_SHARE, 1)
    return ((1 - np.log(share)) / (1 - np.log(COMMON_SHARE))).astype(np.float32)


def _sketch(texts: DataFrame, size: int, idf) -> DataFrame:
    @frees_memory
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, bands, signatures = [], [], []
            for text in values(batch.column(1)):
                text = text or ""
                hashes, weights = weighted_shingles(text, size, idf.value)
                if len(hashes):
                    samples = consistent_samples(hashes, weights)
                    band = np.zeros((2, BANDS), np.uint64)
                    for column in np.moveaxis(samples.reshape(2, BANDS, BAND_SAMPLES), 2, 0):
                        band = mix(band * np.uint64(31) + column)
                    bands.append((band + np.arange(BANDS, dtype=np.uint64)).view(np.int64).ravel())
                    signatures.append(samples.astype(np.uint8).tobytes())
                    digests.append(hashlib.blake2b(hashes.tobytes() + weights.tobytes(), digest_size=16).digest())
                else:
                    bands.append(None)
                    signatures.append(None)
                    digests.append(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=15).digest())
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column(0),
                    "digest": digests,
                    "bands": pa.array(bands, pa.list_(pa.int64())),
                    "signature": pa.array(signatures, pa.binary()),
                }
            )

    return texts.mapInArrow(sketch, "doc_id long, digest binary, bands array<long>, signature binary")


def _signatures(column: pa.Array) -> np.ndarray:
    """Samples by weight and plain ones of each row, a byte of each."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, 2, SAMPLES)


def _centres(members: DataFrame) -> DataFrame:
    """(band, centre): the member of each bucket that agrees most with the bucket's commonest samples.

    The commonest samples are those of up to ``CENTRE_SAMPLE`` random members.
    """

    def commonest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for drawn in batch.column(1).to_pylist():
                drawn = np.frombuffer(b"".join(drawn), np.uint8).reshape(-1, 2 * SAMPLES)
                votes = (drawn[:, None] == drawn[None]).sum(axis=1)
                found.append(drawn[votes.argmax(axis=0), np.arange(2 * SAMPLES)].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["band", "common"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                agreed = (_signatures(batch.column(2)) == _signatures(batch.column(3))).sum(axis=(1, 2))
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(agreed, pa.int64())], ["band", "representative", "signature", "agreed"])

    order = F.xxhash64("representative", "band")
    drawn = members.groupBy("band", F.pmod(order, F.lit(CENTRE_SAMPLE)).alias("slot")).agg(F.min_by("signature", order).alias("signature"))
    common = drawn.groupBy("band").agg(F.collect_list("signature").alias("drawn")).mapInArrow(commonest, "band long, common binary")
    scored = members.join(common, "band").select("band", "representative", "signature", "common")
    scored = scored.mapInArrow(score, "band long, representative long, signature binary, agreed long")
    return scored.groupBy("band").agg(
        F.max_by(F.struct("representative", "signature"), F.struct("agreed", -F.col("representative"))).alias("centre")
    )


def _candidates(members: DataFrame, pivots: DataFrame, least: float) -> DataFrame:
    """Pairs of a member and a pivot of one of its buckets whose samples agree often enough."""

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            share = (_signatures(batch.column("signature")) == _signatures(batch.column("other"))).mean(axis=2).max(axis=1)
            keep = pa.array(share >= least)
            yield pa.RecordBatch.from_arrays(
                [batch.column("a").filter(keep), batch.column("b").filter(keep), pa.array(share).filter(keep)], ["a", "b", "estimate"]
            )

    joined = (
        members.join(pivots, "band")
        .select("representative", "signature", F.explode(F.array_distinct("pivots")).alias("p"))
        .where("representative != p.representative")
        .select(
            F.least("representative", "p.representative").alias("a"),
            F.greatest("representative", "p.representative").alias("b"),
            "signature",
            F.col("p.signature").alias("other"),
        )
    )
    return joined.mapInArrow(agree, "a long, b long, estimate double").groupBy("a", "b").agg(F.max("estimate").alias("estimate"))


def _verified(pairs: DataFrame, texts: DataFrame, size: int, idf, threshold: float) -> DataFrame:
    """The pairs whose exact likeness reaches the threshold."""

    @frees_memory
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, tuple] = {}
        for batch in batches:
            found = []
            for a, b, text, other in zip(*map(values, batch.columns)):
                if b not in known:
                    if len(known) > 64:
                        known.clear()
                    known[b] = weighted_shingles(other, size, idf.value)
                found.append(likeness(weighted_shingles(text, size, idf.value), known[b]) >= threshold)
            keep = pa.array(found, pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(keep), batch.column(1).filter(keep)], ["a", "b"])

    first = texts.select(F.col("representative").alias("a"), "text")
    second = texts.select(F.col("representative").alias("b"), F.col("text").alias("other"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "text", "other").mapInArrow(verify, "a long, b long")


def _paired_blocks(members: DataFrame, chars) -> DataFrame:
    """Members of buckets with several classes, dealt so that any two members of a bucket meet in one cell.

    A large bucket is cut into blocks, and each pair of blocks is a cell (band,
    low, high).  ``side`` is the member's block.
    """
    parts = F.greatest(F.ceil(F.count("*") / BLOCK_MEMBERS), F.ceil(F.sum(chars) / BLOCK_CHARS)).cast("int")
    mixed = members.groupBy("band").agg(parts.alias("parts"), F.count("*").alias("size"), F.min("label").alias("least"), F.max("label").alias("most"))
    mixed = mixed.where("size > 1 and least != most").select("band", "parts")
    dealt = members.join(mixed, "band").withColumn("side", F.pmod(F.xxhash64("representative"), F.col("parts")).cast("int"))
    return dealt.withColumn("facing", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumns(
        {"low": F.least("side", "facing"), "high": F.greatest("side", "facing")}
    )


def _open_pairs(cell: pa.Table, band: int, low: int, high: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs of a cell that are in two classes and agree often enough, most alike first.

    A pair counts only in the least of the buckets that both are in, and in a
    cell of two blocks only across them.
    """
    label, side = cell["label"].to_numpy(), cell["side"].to_numpy()
    rows, columns = np.flatnonzero(side == low), np.flatnonzero(side == high)
    if not len(rows) or not len(columns) or (label == label[0]).all():
        return rows[:0], rows[:0]
    signatures = _signatures(cell["signature"])
    agreed = np.zeros((2, len(rows), len(columns)), np.uint8)
    for kind in range(2):
        for own, other in zip(signatures[rows, kind].T, signatures[columns, kind].T):
            agreed[kind] += own[:, None] == other
    agreed = agreed.max(axis=0)
    open_ = (agreed >= least * SAMPLES) & (label[rows][:, None] != label[columns])
    if low == high:
        open_ = np.triu(open_, 1)
    a, b = np.nonzero(open_)
    agreed, a, b = agreed[a, b], rows[a], columns[b]
    bands = cell["bands"].combine_chunks().flatten().to_numpy().reshape(-1, 2, BANDS)
    none = np.iinfo(np.int64).max
    first = np.full(len(a), none)
    for i in range(BANDS):
        for one, other in ((0, 0), (0, 1), (1, 0), (1, 1)):
            value = bands[a, one, i]
            first = np.minimum(first, np.where(value == bands[b, other, i], value, none))
    own = first == band
    order = np.argsort(-agreed[own].astype(np.int16), kind="stable")
    return a[own][order], b[own][order]


def _remaining_links(members: DataFrame, texts_of: Callable[[DataFrame], DataFrame], size: int, idf, threshold: float, least: float, work: str) -> DataFrame:
    """Links between classes that the pivots left apart; every candidate pair between two classes is tested.

    ``members`` has band, representative, signature, bands and label, the class so
    far.  Members with such a pair are found by their samples alone, and only their
    texts are compared.  Inside a cell, a pair that earlier links have joined
    needs no test, so a cell gives fewer links than it has members.
    """

    def unsettled(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band, low, high = (k.as_py() for k in key)
        cell = pa.Table.from_batches(batches)
        found = np.unique(np.concatenate(_open_pairs(cell, band, low, high, least)))
        yield pa.RecordBatch.from_pydict({"band": pa.array([band] * len(found), pa.int64()), "representative": cell["representative"].to_numpy()[found]})

    def link(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell = pa.Table.from_batches(batches)
        label, known, joined, links = cell["label"].to_pylist(), {}, {}, []

        def root(node: int) -> int:
            while node in joined:
                node = joined[node]
            return node

        def shingles(i: int) -> tuple[np.ndarray, np.ndarray]:
            if i not in known:
                known[i] = weighted_shingles(cell["text"][i].as_py(), size, idf.value)
            return known[i]

        for a, b in zip(*(side.tolist() for side in _open_pairs(cell, *(k.as_py() for k in key), least))):
            one, other = root(label[a]), root(label[b])
            if one != other and likeness(shingles(a), shingles(b)) >= threshold:
                joined[max(one, other)] = min(one, other)
                links.append((a, b))
        ends = np.array(links, np.int64).reshape(-1, 2)
        nodes = cell["representative"].to_numpy()
        yield pa.RecordBatch.from_pydict({"a": nodes[ends[:, 0]], "b": nodes[ends[:, 1]]})

    columns = ["band", "low", "high", "side", "representative", "label", "signature", "bands"]
    cells = _paired_blocks(members, F.lit(0)).select(*columns).groupBy("band", "low", "high")
    cells.applyInArrow(unsettled, "band long, representative long").distinct().write.parquet(f"{work}/unsettled")
    found = members.sparkSession.read.parquet(f"{work}/unsettled")
    texts_of(found.select("representative")).write.parquet(f"{work}/last_texts")
    left = members.join(found, ["band", "representative"]).join(members.sparkSession.read.parquet(f"{work}/last_texts"), "representative")
    return _paired_blocks(left, F.length("text")).select(*columns, "text").groupBy("band", "low", "high").applyInArrow(link, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """(node, component): the least node that links lead to, for every linked node.

    Each round finds the least label's label among a node's neighbours.  It
    lowers the node's label and that of the node it is labelled with, so whole
    trees join at once and rounds grow with the logarithm of a chain's length.
    Labels are checkpointed every round and only ever fall, so the rounds end.
    """
    edges = links.select(F.col("a").alias("node"), F.col("b").alias("near"))
    edges = edges.union(edges.select("near", "node")).distinct().checkpoint()
    labels = edges.groupBy("node").agg(F.least("node", F.min("near")).alias("component")).checkpoint()
    while True:
        beyond = labels.select(F.col("node").alias("component"), F.col("component").alias("beyond"))
        jumped = labels.join(beyond, "component").select("node", "component", "beyond")
        near = edges.join(jumped.select(F.col("node").alias("near"), "beyond"), "near").groupBy("node").agg(F.min("beyond").alias("found"))
        lower = jumped.join(near, "node").select("node", "component", F.least("beyond", "found").alias("next"))
        hooks = lower.groupBy("component").agg(F.min("next").alias("hook")).withColumnRenamed("component", "node")
        stepped = lower.join(hooks, "node", "left").select("node", F.least("component", "next", "hook").alias("next"), "component").checkpoint()
        labels = stepped.select("node", F.col("next").alias("component"))
        if stepped.where("component != next").isEmpty():
            return labels


def near_duplicate_classes(documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5) -> DataFrame:
    """(doc_id, class_id): documents linked by a weighted or plain Jaccard similarity of ``threshold`` or more.

    ``documents`` needs the columns doc_id and text; others are ignored.  A
    class is named by its least doc_id, and a document without near
    duplicates is a class of its own.  Words are compared without case,
    spacing and punctuation.  Texts of fewer words than a shingle are one
    shingle.  Texts without words, null counting as empty, are alike only if
    they are equal.  Repeated rows come back as often as they came.  Rows
    whose doc_id is null are returned with a null class.

    Documents with equal shingles are one node, so copies cost one row each.
    Pairs are verified in three turns: first each document's most promising
    pair with a pivot, then the pairs with pivots that could still join two
    classes, then all other pairs of a bucket that could.
    """
    spark = documents.sparkSession
    ship_package(spark)
    work = shared_dir(spark, "near_duplicates")
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    idf = spark.sparkContext.broadcast(document_idf(spark, texts.select("text"), shingle_words))
    _sketch(texts.where("doc_id is not null"), shingle_words, idf).write.parquet(f"{work}/sketches")
    sketches = spark.read.parquet(f"{work}/sketches")
    sketches.groupBy("digest").agg(
        F.min("doc_id").alias("representative"), F.first("bands").alias("bands"), F.first("signature").alias("signature")
    ).write.parquet(f"{work}/nodes")
    nodes = spark.read.parquet(f"{work}/nodes")

    members = nodes.where("bands is not null").select("representative", "signature", "bands", F.explode(F.array_distinct("bands")).alias("band"))
    member = F.struct("representative", "signature")
    pivots = [F.min_by(member, F.xxhash64("representative", "band", F.lit(i))).alias(f"p{i}") for i in range(PIVOTS)]
    members.groupBy("band").agg(F.count("*").alias("size"), *pivots).where("size > 1").select(
        "band", "size", F.array(*[f"p{i}" for i in range(PIVOTS)]).alias("pivots")
    ).write.parquet(f"{work}/pivots")
    pivots = spark.read.parquet(f"{work}/pivots")
    sized = members.join(broadcast_if_small(pivots.select("band", "size")), "band", "left")
    # A bucket of two has no pair beside that with its pivot.
    larger, crowded = (sized.where(F.col("size") > least).drop("size") for least in (2, 2 * PIVOTS))
    _centres(crowded).write.parquet(f"{work}/centres")
    centres = spark.read.parquet(f"{work}/centres").select("band", F.array("centre").alias("pivots"))
    least = threshold - 0.2
    _candidates(members, pivots.select("band", "pivots").unionByName(centres), least).write.parquet(f"{work}/pairs")
    pairs = spark.read.parquet(f"{work}/pairs")

    def texts_of(representatives: DataFrame) -> DataFrame:
        wanted = broadcast_if_small(representatives.distinct().withColumnRenamed("representative", "doc_id"))
        found = texts.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        return found.select(F.col("doc_id").alias("representative"), F.coalesce("text", F.lit("")).alias("text"))

    texts_of(pairs.select(F.explode(F.array("a", "b")).alias("representative"))).write.parquet(f"{work}/texts")
    candidate_texts = spark.read.parquet(f"{work}/texts")

    best = pairs.groupBy("b").agg(F.max_by("a", F.struct("estimate", -F.col("a"))).alias("a")).select("a", "b")
    _verified(best, candidate_texts, shingle_words, idf, threshold).write.parquet(f"{work}/links")
    links = spark.read.parquet(f"{work}/links")
    labels = components(links)
    named = pairs.select("a", "b").join(best, ["a", "b"], "left_anti")
    for end in ("a", "b"):
        named = named.join(labels.select(F.col("node").alias(end), F.col("component").alias(f"class_{end}")), end, "left")
    open_pairs = named.where("coalesce(class_a, a) != coalesce(class_b, b)").select("a", "b")
    _verified(open_pairs, candidate_texts, shingle_words, idf, threshold).write.parquet(f"{work}/more_links")
    more = spark.read.parquet(f"{work}/more_links")
    if not more.isEmpty():
        links = links.union(more)
        labels = components(links)

    labelled = larger.join(labels.withColumnRenamed("node", "representative"), "representative", "left")
    labelled = labelled.withColumn("label", F.coalesce("component", "representative")).drop("component")
    _remaining_links(labelled, texts_of, shingle_words, idf, threshold, least, work).write.parquet(f"{work}/last_links")
    last = spark.read.parquet(f"{work}/last_links")
    if not last.isEmpty():
        labels = components(links.union(last))

    classes = nodes.select("digest", "representative").join(labels.withColumnRenamed("node", "representative"), "representative", "left")
    classes.select("digest", F.coalesce("component", "representative").alias("class_id")).write.parquet(f"{work}/classes")
    found = sketches.select("doc_id", "digest").join(spark.read.parquet(f"{work}/classes"), "digest").select("doc_id", "class_id")
    return found.unionByName(texts.where("doc_id is null").select("doc_id", F.lit(None).cast("long").alias("class_id")))


def one_of_each_class(documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5) -> DataFrame:
    """The rows of ``documents`` with the least doc_id of their class, one for each class.

    Rows without a doc_id stay.  Of rows with one doc_id, any one stays.
    """
    classes = near_duplicate_classes(documents, threshold, shingle_words)
    named = classes.where("doc_id = class_id").groupBy("doc_id").agg(F.count("*").alias("copies")).checkpoint()
    single = documents.join(broadcast_if_small(named.where("copies = 1").select("doc_id")), "doc_id", "left_semi")
    repeated = documents.join(broadcast_if_small(named.where("copies > 1").select("doc_id")), "doc_id", "left_semi")
    return single.union(repeated.dropDuplicates(["doc_id"]).select(*single.columns)).unionByName(documents.where("doc_id is null"))


def corpus_duplicate_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document of the corpus with the class of near duplicates it belongs to."""
    return near_duplicate_classes(read_table(spark, base_dir, "documents"))
