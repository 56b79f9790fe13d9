"""Phrases, toxic sentences and spelling variants, over small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from darkq.llm import collocations, spelling, toxicity

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _expected_phrases(rows, top, min_count, max_words):
    """The same report by plain counting."""
    found, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, max_words + 1):
                found.update((lang, tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    often = {k: n for k, n in found.items() if n >= min_count and len(k[1]) > 1}
    inside = {(lang, p[i:j]) for (lang, p), n in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) and often[lang, p[i:j]] <= n}
    ranked = defaultdict(list)
    for (lang, phrase), a in often.items():
        if (lang, phrase) not in inside:
            cuts = [(found[lang, phrase[:k]], found[lang, phrase[k:]]) for k in range(1, len(phrase))]
            score, k = min((1000 * a * total[lang] // (left * right), k) for k, (left, right) in enumerate(cuts))
            ranked[lang].append((-score, -a, " ".join(phrase).encode(), *cuts[k]))
    return {
        (lang, i + 1, phrase.decode(), -a, left, right, total[lang], -score)
        for lang, rows in ranked.items()
        for i, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top])
    }


def test_phrases_equal_plain_counts(spark, monkeypatch):
    rng = random.Random(5)
    vocabulary = ["new", "York", "the", "of", "été", "\xa0x", "ß", "\x00", "a" * 300]
    marks = [" ", " ", " ", " ", "\t", "  ", ", ", ".", "\n", " \x0b"]
    rows = [(rng.choice(["en", "fr", None]), "".join(rng.choice(vocabulary) + rng.choice(marks) for _ in range(rng.randint(0, 80)))) for _ in range(150)]
    rows += [("en", None), ("en", ""), ("de", " . , "), ("en", "one two three four five six. " * 40), ("en", "la la la la la la la " * 30)]
    documents = spark.createDataFrame([(lang, text, 1, "x") for lang, text in rows], "lang string, text string, n int, phrase string")
    # Long texts are read in parts; small parts let the test see their borders.
    monkeypatch.setattr(collocations, "_PIECE", 64)
    got = {tuple(row) for row in collocations.collocations(documents, top=40, min_count=12, max_words=5).collect()}
    assert got == _expected_phrases(rows, 40, 12, 5)


def test_phrases_are_counted_over_the_borders_of_tasks(spark):
    rng = random.Random(6)
    rows = [(rng.choice(["en", "fr"]), " ".join(rng.choices(["a", "b", "b\x00", "ba"], [6, 3, 1, 1], k=60))) for _ in range(60)]
    documents = spark.createDataFrame(rows, "lang string, text string")
    settings = {"spark.sql.shuffle.partitions": "23", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        got = {tuple(row) for row in collocations.collocations(documents, top=500, min_count=9).collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert got == _expected_phrases(rows, 500, 9, 5)


def test_a_word_gives_one_entry_however_many_phrases_begin_with_it(spark):
    rng = random.Random(7)
    rows = [("en", " ".join(rng.choices("abcdefgh", k=500))) for _ in range(20)]
    entries = collocations.sequence_entries(spark.createDataFrame(rows, "lang string, text string"), min_count=50).collect()
    assert sum(row.n for row in entries if row.sequence) == sum(row.n for row in entries if not row.sequence) == 20 * 500
    assert sum(1 for row in entries if row.sequence) <= 20 * 500


def test_phrases_of_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_association_is_exact_beyond_64_bits(spark):
    rows = [(10**12 + 7, 10**13 + 1, 10**12 + 9, 10**12 + 11), (100, 10**15, 100, 100), (1, 1, 1000, 1001), (3, 7, 7, 3)]
    score = collocations.association("a", "n", "l", "r").alias("score")
    got = spark.createDataFrame(rows, "a long, n long, l long, r long").select("a", "n", "l", "r", score).collect()
    assert all(row.score == 1000 * row.a * row.n // (row.l * row.r) for row in got)


def _near(a, b):
    """Whether one inserted, deleted or replaced character turns a into b."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def test_spelling_forms_equal_all_pairs(spark):
    rng = random.Random(9)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 8))): rng.choice([1, 5, 5, 24, 25, 130, 700]) for _ in range(500)}
    words |= {"message": 10**18, "mesage": 10**17, "messages": 2 * 10**16, "aaaaaaa": 3, "x" * 400: 9, "x" * 399: 50}
    near = {w: [v for v in words if v != w and _near(w, v)] for w in words}
    form = {}
    for word, n in words.items():
        best = min(near[word], key=lambda v: (-words[v], v), default=None)
        form[word] = best if best is not None and words[best] >= 5 * n else None

    def root(word):
        return root(form[word]) if form[word] else word

    expected = {w: (form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}
    rows = spark.createDataFrame([(w, n, "kept out") for w, n in [*words.items(), (None, 7)]], "word string, n long, form string")
    got = {row.word: tuple(row)[1:] for row in spelling.spelling_forms(rows).collect()}
    assert got == expected


def test_words_are_latin_runs_counted_from_six_letters(spark):
    text = "Straße ÉTÉS Garçons' garçons garçonsгод x2garçons GARçONS garÇons"
    rows = spark.createDataFrame([(text,), (None,), ("",)], "text string")
    words = rows.select(spelling.F.explode(spelling.words_of(spelling.F.col("text"))).alias("word"))
    assert {tuple(r) for r in spelling.count_words(words, min_count=1).collect()} == {("straße", 1), ("garçons", 5), ("garÇons", 1)}
    assert spelling.spelling_forms(spelling.count_words(words)).count() == 1
    with pytest.raises(ValueError):
        spelling.spelling_forms(spelling.count_words(words), dominance=1)


def _made_up_comments():
    """Invented comments; some hold one rude sentence among harmless ones."""
    rng = random.Random(3)
    calm = "the a river walks under bridge with many boats and people near market in spring rain today".split()
    rude = ["You utter numpty", "what a pillock", "Such numpties everywhere"]
    rows = []
    for i in range(600):
        sentences = [" ".join(rng.choices(calm, k=rng.randint(3, 12))) for _ in range(rng.randint(1, 9))]
        if i % 4 == 0:
            sentences.insert(rng.randrange(len(sentences) + 1), rng.choice(rude) + " " + rng.choice(calm))
        rows.append((i, ". ".join(sentences) + rng.choice([".", "!", ""]), int(i % 4 == 0)))
    return rows


def test_toxicity_finds_documents_and_their_sentences(spark):
    rows = _made_up_comments()
    odd = [(1000, None), (1001, ""), (1002, "?!."), (1003, "İ " * 9 + ". You numpty"), (None, "what a pillock"), (3, rows[3][1])]
    documents = spark.createDataFrame([(i, text, "s", 0.0) for i, text, _ in rows] + [(*r, None, None) for r in odd], "doc_id long, text string, toxic string, score double")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i % 3] + [(1, None), (None, 1), (7, 7)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(documents, toxicity.train_toxicity(documents, labels)).collect()
    assert len(found) == len(rows) + len(odd)
    scores = {row.doc_id: row for row in found}
    held_out = [(row, t) for i, _, t in rows if i % 3 == 0 for row in [scores[i]]]
    assert sum((row.score >= 0.5) == (t == 1) for row, t in held_out) >= 0.97 * len(held_out)
    for row, toxic in held_out:
        spans = [row.text[s.start : s.end].lower() for s in row.offending]
        if toxic and row.score >= 0.5:
            assert any("nump" in s or "pillock" in s for s in spans)
        assert not any("nump" not in s and "pillock" not in s for s in spans)
    assert scores[1000].score == scores[1001].score == scores[1002].score < 0.5
    assert [scores[1003].text[s.start : s.end] for s in scores[1003].offending] == [" You numpty"]
    assert scores[None].score >= 0.5 and scores[None].toxic is None


def test_toxicity_without_labels_or_documents(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.train_toxicity(documents, labels)
    assert 0 < toxicity.score_toxicity(documents, model).first().score < 1
    assert toxicity.score_toxicity(documents.limit(0), model).count() == 0
