"""Mining phrases whose words occur together more often than chance would have it.

1. A first pass sums words and pairs of neighbouring words by a hash, and a filter of
   fixed size tells each task which may be frequent.  It can let rare ones pass,
   whose phrases then drop out by their exact counts.
2. The corpus gets an index of word sequences: each occurrence of a word gives one
   entry at most, which holds the word and those after it, up to the greatest length
   of a phrase or the next rare pair.  Equal entries are summed.
3. Spark sorts the index over all tasks.  All entries that begin with a phrase lie next
   to each other there, so that one reading gives the exact counts of the phrases of
   every length.
4. Frequent phrases are scored by their weakest cut, and fragments of longer
   phrases are dropped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from darkq.llm.hashing import mix, span_hashes
from darkq.session import ship_package, shared_dir
from darkq.sources.tables import read_table

SHARD_WORDS = 1 << 21
FILTER_BITS = 26
_FILTER_BLOCKS = 64
_PIECE = 1 << 20
_ENTRY = ["lang", "sequence", "n"]

# Bytes of UTF-8 text: capital letters become small, tabs become spaces, and the
# marks that end a piece become a byte that no UTF-8 text holds.
_BREAK = b"\xff"
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_TABLE = bytes.maketrans(bytes(range(65, 91)) + b"\t" + _BREAKS, bytes(range(97, 123)) + b" " + _BREAK * len(_BREAKS))


class Shard:
    """The words of several texts in one array each of hashes, pieces and places.

    Words of one piece are neighbours in the texts if they are in the arrays.
    Hashes differ between languages.
    """

    def __init__(self):
        self.blocks, self.pending, self.waiting, self.length, self.breaks = [], [], 0, 0, 0
        self.found, self.text_starts, self.languages = [], [], []
        self.size = 0

    def add(self, language: str, text: bytes) -> None:
        """Take in a text; a long one is read in parts."""
        self.text_starts.append(self.length + self.waiting)
        self.languages.append(language)
        at = 0
        while at < len(text):
            cut = text.find(b" ", at + _PIECE)
            cut = len(text) if cut < 0 else cut
            self.pending.append(text[at:cut].translate(_TABLE))
            self.waiting += cut - at
            at = cut
            if self.waiting >= _PIECE:
                self._read()
        self.pending.append(_BREAK)
        self.waiting += 1

    def _read(self) -> None:
        data = b"".join(self.pending)
        codes = np.frombuffer(data, np.uint8)
        ends = codes == _BREAK[0]
        edges = np.flatnonzero(np.diff((codes != 32) & ~ends, prepend=False, append=False))
        starts, stops = edges[::2], edges[1::2]
        passed = np.cumsum(ends, dtype=np.int32)
        self.found.append((span_hashes(codes, starts, stops), passed[starts] + np.int32(self.breaks), starts + self.length, (stops - starts).astype(np.int32)))
        self.blocks.append(data)
        self.length += len(data)
        self.breaks += int(passed[-1]) if len(passed) else 0
        self.size += len(starts)
        self.pending, self.waiting = [], 0

    def close(self) -> None:
        """Make the arrays, once all texts are in."""
        self._read()
        self.hashes, pieces, self.starts, self.sizes = map(np.concatenate, zip(*self.found))
        self.linked = pieces[1:] == pieces[:-1]
        self.data, self.found, self.blocks = b"".join(self.blocks), [], []
        names = sorted(set(self.languages))
        salts = np.array([int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest()) for name in names], np.uint64)
        codes = np.array([names.index(name) for name in self.languages], np.int16)
        self.language = codes[np.searchsorted(self.text_starts, self.starts, "right") - 1]
        self.names = names
        self.hashes = mix(self.hashes ^ salts[self.language])

    def pairs(self) -> np.ndarray:
        """A hash of each word with the next one, 0 where a piece ends between them."""
        return np.where(self.linked, mix(self.hashes[:-1] * np.uint64(0xD6E8FEB86659FD93) + self.hashes[1:]), np.uint64(0))

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """All words with one space behind each, and where each begins; the last place is the end."""
        codes = np.frombuffer(self.data, np.uint8)
        kept = (codes != 32) & (codes != _BREAK[0])
        kept[self.starts + self.sizes] = True
        places = np.concatenate([[0], np.cumsum(self.sizes + 1, dtype=np.int64)])
        words = codes[kept]
        words[places[1:] - 1] = 32
        return words.tobytes(), places


def read_shards(batches: Iterator[pa.RecordBatch], shard_words: int = SHARD_WORDS) -> Iterator[Shard]:
    """Shards of whole texts from batches of (language, text as bytes)."""
    shard = Shard()
    for batch in batches:
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            shard.add(language, text.as_py())
            if shard.size >= shard_words:
                shard.close()
                yield shard
                shard = Shard()
    if shard.languages:
        shard.close()
        if shard.size:
            yield shard


def _texts(documents: DataFrame) -> DataFrame:
    language = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    return documents.select(language.alias("lang"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))


def frequent_cells(texts: DataFrame, min_count: int) -> np.ndarray:
    """A filter that lets every word and every pair of neighbours pass that occurs ``min_count`` times or more.

    It holds one bit for each cell of hashes, 2**FILTER_BITS of them, so its size
    does not depend on the texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in read_shards(batches):
            for hashes in (shard.hashes, shard.pairs()):
                found, counts = np.unique(hashes >> np.uint64(16), return_counts=True)
                for at in range(0, len(found), 1 << 16):
                    part = slice(at, at + (1 << 16))
                    yield pa.RecordBatch.from_arrays([pa.array(found[part].view(np.int64)), pa.array(counts[part], pa.int64())], ["hash", "n"])

    def mark(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros((1 << FILTER_BITS) // _FILTER_BLOCKS, bool)
        for batch in batches:
            bits[batch.column("cell").to_numpy()] = True
        yield pa.RecordBatch.from_pydict({"block": pa.array([key[0].as_py()], pa.int32()), "bits": [np.packbits(bits).tobytes()]})

    size = (1 << FILTER_BITS) // _FILTER_BLOCKS
    # Each shard has summed its own hashes already: a second partial sum would find little to add.
    counted = texts.mapInArrow(count, "hash long, n long").repartition("hash")
    frequent = counted.groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    cell = F.pmod("hash", F.lit(1 << FILTER_BITS))
    cells = frequent.select((cell / size).cast("int").alias("block"), (cell % size).cast("int").alias("cell")).distinct()
    found = np.zeros((_FILTER_BLOCKS, size // 8), np.uint8)
    for row in cells.groupBy("block").applyInArrow(mark, "block int, bits binary").collect():
        found[row.block] = np.frombuffer(row.bits, np.uint8)
    return found.ravel()


def sequence_entries(documents: DataFrame, min_count: int = 100, max_words: int = 5) -> DataFrame:
    """(lang, sequence, n): the entries of the index, with a space behind each word.

    A frequent pair gives an entry for each time it occurs: its words and those after
    them, up to ``max_words``, as long as neighbours are frequent pairs.  Other
    occurrences of a frequent word are summed in entries of that word alone.  The
    empty sequence holds the number of all words of a language.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = _texts(documents)
    passing = spark.sparkContext.broadcast(frequent_cells(texts, min_count))

    def passes(hashes: np.ndarray) -> np.ndarray:
        cells = (hashes >> np.uint64(16)) % np.uint64(1 << FILTER_BITS)
        return passing.value[cells >> np.uint64(3)] >> (7 - (cells & np.uint64(7))).astype(np.uint8) & 1 > 0

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in read_shards(batches):
            names, (data, places) = pa.array(shard.names, pa.string()), shard.spaced()
            totals = np.bincount(shard.language, minlength=len(names))
            yield pa.RecordBatch.from_arrays([names, pa.array([b""] * len(names), pa.binary()), pa.array(totals, pa.int64())], _ENTRY)
            frequent, pairs = passes(shard.hashes), shard.pairs()
            linked = np.append((pairs > 0) & passes(pairs) & frequent[1:] & frequent[:-1], False)
            alone = np.flatnonzero(frequent & ~linked)
            _, first, counts = np.unique(shard.hashes[alone], return_index=True, return_counts=True)
            begin, ends = np.flatnonzero(linked), np.flatnonzero(~linked)
            last = np.minimum(begin + max_words - 1, ends[np.searchsorted(ends, begin)])
            for starts, stops, n in ((alone[first], alone[first], counts), (begin, last, np.ones(len(begin), np.int64))):
                for at in range(0, len(starts), 1 << 15):
                    part = slice(at, at + (1 << 15))
                    spans = zip(places[starts[part]].tolist(), places[stops[part] + 1].tolist())
                    sequences = pa.array([data[i:j] for i, j in spans], pa.binary())
                    yield pa.RecordBatch.from_arrays([names.take(pa.array(shard.language[starts[part]])), sequences, pa.array(n[part], pa.int64())], _ENTRY)

    return texts.mapInArrow(enter, "lang string, sequence binary, n long")


def phrase_counts(documents: DataFrame, min_count: int = 100, max_words: int = 5) -> DataFrame:
    """(lang, phrase, words, n): words and phrases of up to ``max_words`` words that occur ``min_count`` times or more.

    Words are separated by spaces and tabs, and phrases do not reach over
    punctuation or line ends; A to Z count as small letters.  Every occurrence
    counts, overlapping ones too.  The row with 0 words and an empty phrase
    holds the number of all words of a language, however few.  Null languages
    count as ``und`` and null texts as empty.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The words of the last entry, and for each the entries so far that begin with the words up to it.
        # A task's first and last phrases may go on in another task, so they leave with any count.
        language, words, counts, shared, found = None, None, [], 0, []

        def close(depth: int, least: int) -> None:
            while len(counts) > depth:
                n, size = counts.pop(), len(counts) + 1
                if counts:
                    counts[-1] += n
                if n >= least or size <= shared:
                    found.append((language, b" ".join(words[:size]), size, n))

        for batch in batches:
            for lang, sequence, n in zip(*(column.to_pylist() for column in batch.columns)):
                if not sequence:
                    found.append((lang, b"", 0, n))
                    continue
                entry, same = sequence.split(b" ")[:-1], 0
                if words is None:
                    language, words, counts, shared = lang, entry, [0] * len(entry), len(entry)
                if lang == language:
                    while same < len(words) and same < len(entry) and words[same] == entry[same]:
                        same += 1
                close(same, min_count)
                shared = min(shared, same)
                language, words = lang, entry
                counts += [0] * (len(entry) - same)
                counts[-1] += n
            yield _counted(found)
            found.clear()
        close(0, 0)
        yield _counted(found)

    # Equal entries are summed before the sort, so that a passage with many copies does not fill one task.
    entries = sequence_entries(documents, min_count, max_words).groupBy("lang", "sequence").agg(F.sum("n").alias("n"))
    counted = entries.orderBy("lang", "sequence").mapInArrow(count, "lang string, phrase binary, words int, n long")
    summed = counted.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | (F.col("words") == 0))
    return summed.select("lang", F.col("phrase").cast("string").alias("phrase"), "words", "n")


def _counted(rows: list[tuple[str, bytes, int, int]]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * 4
    types = {"lang": pa.string(), "phrase": pa.binary(), "words": pa.int32(), "n": pa.int64()}
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, types.values())], list(types))


def association(a: str, n: str, left: str, right: str) -> Column:
    """floor(1000 * a * n / (left * right)) of four columns of whole numbers, in exact arithmetic."""
    a, n, left, right = (f"cast({c} as decimal(19, 0))" for c in (a, n, left, right))
    return F.expr(f"cast(({a} * {n} * 1000BD) div ({left} * {right}) as long)")


def collocations(documents: DataFrame, top: int = 2000, min_count: int = 100, max_words: int = 5) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the phrases of each language that hold together best.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` its two parts at the cut
    that scores least, ``n`` all words of the language, and the score is a
    thousand times how much oftener the parts meet than chance would have it.
    Phrases that occur no more often than a longer one around them are left
    out.  Ties go to the more frequent, then to the first by its UTF-8 bytes.
    """
    spark = documents.sparkSession
    work = shared_dir(spark, "collocations")
    phrase_counts(documents, min_count, max_words).write.parquet(f"{work}/counts")
    counts = spark.read.parquet(f"{work}/counts")
    phrases = counts.where("words > 1")

    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")
    parts = phrases.select("lang", "phrase", F.col("n").alias("a"), "words", cut).withColumns(
        {"left": F.expr("substring_index(phrase, ' ', cut)"), "right": F.expr("substring_index(phrase, ' ', cut - words)")}
    )
    for side, name in (("left", "l"), ("right", "r")):
        parts = parts.join(counts.where("words > 0").select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    parts = parts.join(F.broadcast(counts.where("words = 0").select("lang", "n")), "lang").withColumn("score", association("a", "n", "l", "r"))
    scored = parts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("least"))

    # What occurs as often as a phrase around it occurs as often as one with a single word more.
    inner = F.expr("explode(array(substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words)))")
    around = phrases.where("words > 2").select("lang", inner.alias("phrase"), F.col("n").alias("a")).distinct()
    whole = scored.join(around, ["lang", "phrase", "a"], "left_anti").select("lang", "phrase", "a", "least.l", "least.r", "n", "least.score")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each part first, so that no task orders all phrases of a language.
    part = F.pmod(F.xxhash64("phrase"), F.lit(256))
    best = whole.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
    best = best.where(F.col("rank") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return best.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 phrases of each language of the corpus that hold together best."""
    return collocations(read_table(spark, base_dir, "documents").select("lang", "text"))
