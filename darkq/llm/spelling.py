"""Grouping the spelling variants of words, such as typing errors, under their usual form.

Two words are near if one inserted, deleted or replaced character turns one into
the other.  Near words are found by asymmetric chunks, without comparing all words:

1. The longer word is cut into two halves.  One edit damages one half only, so
   the other half is a chunk that both words hold, moved by one place at most.
2. Inside the damaged half the same holds again for its own two halves, so that
   half's whole part joins the chunk in the key, and buckets stay small however
   many words begin or end alike.
3. The other word gives the runs of characters (grams) that such a chunk can meet:
   those at its place, and those one place before for a word shorter by one.
4. Words with a common key are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from darkq.session import checkpoint_root

# A word is a run of Latin letters of the first two Unicode blocks.
LETTERS = r"[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """All words of a text in order, with A to Z in lower case; null for a null text."""
    return F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(LETTERS), F.lit(0))


def count_words(words: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """(word, n): words of at least ``min_length`` characters that occur at least ``min_count`` times.

    ``words`` has a row for each occurrence, in the column word; null counts for nothing.
    """
    return words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _quarters(length: Column) -> list[tuple[Column, Column]]:
    """Start and end of the two halves of each half of a word."""
    half = (length / 2).cast("int")
    cuts = [F.lit(0), (half / 2).cast("int"), half, ((half + length) / 2).cast("int"), length]
    return list(zip(cuts, cuts[1:]))


def _keys(word: Column, shift: int = 0) -> Column:
    """What is left of a word beside each quarter in turn, as a word with ``shift`` characters more would hold it.

    What follows the damaged quarter is moved by the shift.  The length and
    the quarter belong to the key.
    """
    length = F.length(word) + shift
    kept = [
        F.concat(F.substr(word, F.lit(1), start), F.substr(word, end + 1 - shift)) for start, end in _quarters(length)
    ]
    return F.array(*[F.concat_ws(" ", length, F.lit(i), chunks) for i, chunks in enumerate(kept)])


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): every pair of near words, once from each side.

    ``words`` has the columns word and n, no word twice.
    """
    longer = words.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.explode(_keys(F.col("word"))).alias("key"))
    grams = F.concat(_keys(F.col("word")), _keys(F.col("word"), 1))
    other = words.select(F.col("word").alias("b"), F.col("n").alias("b_n"), F.explode(grams).alias("key"))
    once = (F.length("a") > F.length("b")) | (F.col("a") < F.col("b"))
    pairs = longer.join(other, "key").where(once & (F.levenshtein("a", "b", 1) == 1)).select("a", "a_n", "b", "b_n").distinct()
    sides = [
        F.struct(F.col(own).alias("word"), F.col(f"{own}_n").alias("n"), F.col(other).alias("near"), F.col(f"{other}_n").alias("near_n"))
        for own, other in (("a", "b"), ("b", "a"))
    ]
    return pairs.select(F.inline(F.array(*sides)))


def spelling_forms(words: DataFrame, dominance: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n): each word with its usual form.

    The form is the near word that occurs most often (of equals the first in
    code-point order), if it occurs at least ``dominance`` times as often as the
    word; else null.  The root is where the forms of forms end, the word itself
    if it has none.  ``words`` has the columns word and n, no word twice;
    others are ignored.  Rows with a null word are left out.
    """
    if dominance < 2:
        raise ValueError("a form must be more frequent than its variants, so dominance is at least 2")
    checkpoint_root(words.sparkSession)
    words = words.where("word is not null").select("word", F.col("n").cast("long")).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    near = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best)
    often, usual = -F.col("best.less"), F.expr(f"-best.less div {int(dominance)} >= n")
    near = near.select("word", "n_near", F.when(usual, F.col("best.form")).alias("form"), F.when(usual, often).alias("form_n")).checkpoint()

    # Each round doubles the steps taken; every step multiplies n by dominance, so chains are short.
    roots = near.where("form is not null").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        beyond = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        stepped = roots.join(beyond, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), "beyond").checkpoint()
        roots = stepped.select("word", "root")
        if stepped.where("beyond is not null").isEmpty():
            break
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n"
    )
