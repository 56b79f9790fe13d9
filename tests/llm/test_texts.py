"""Operators over texts against brute-force versions, round trips and held-out accuracy."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from darkq.llm import byte_bpe, language, near_duplicates, packing, privacy, quality, versions

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
DOCUMENT = "doc_id long, text string, lang string, source string, score string, digest int, ids string"

# Made up for these tests: words without meaning, and texts with odd characters.
WORDS = ["lorn", "tavi", "mesk", "pluro", "dent", "oshi", "krael", "vum", "sito", "branu", "fex", "ilvo", "quand", "zert"]
ODD = [None, "", " ", "\n\n", "a", "ß ÄÖ́ 日本語 🙂", "\x00\x01\x02", "..", "<|endoftext|> it's  \t 123", "x" * 5000, "word " * 20_000]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def odd_documents(spark):
    rows = [(i, text, None if i % 2 else "xx", None if i % 3 else "s", "clash", 1, "clash") for i, text in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id", None, None, None, None, None)], DOCUMENT).repartition(3)


def operators(documents):
    """The result of every operator over documents, by name."""
    labels = documents.sparkSession.createDataFrame([(1, 1), (2, 0), (4, 1), (None, 1), (5, None)], "doc_id long, quality int")
    return {
        "packing": packing.pack_documents(documents, f"{VOCABULARY}.json"),
        "encoding": byte_bpe.decode_ids(byte_bpe.encode_texts(documents.withColumn("decoded", documents["ids"]), f"{VOCABULARY}.tiktoken"), f"{VOCABULARY}.tiktoken"),
        "near": near_duplicates.near_duplicate_classes(documents),
        "privacy": privacy.find_personal_data(documents),
        "versions": versions.compare_versions(documents.withColumn("other", documents["source"]), "text", ["other"]),
        "language": language.identify_language(documents, language.train_language(documents)),
        "quality": quality.score_quality(documents, quality.train_quality(documents, labels)),
    }


def test_odd_and_empty_tables(odd_documents):
    total = odd_documents.count()
    for name, result in operators(odd_documents).items():
        rows = result.collect()
        assert len(rows) >= total if name == "packing" else len(rows) == total, name
    for name, result in operators(odd_documents.limit(0)).items():
        assert result.collect() == [], name


def test_encoding_equals_the_library(odd_documents):
    with open(f"{VOCABULARY}.tiktoken", "rb") as file:
        ranks = byte_bpe.read_ranks(file.read())
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_texts(odd_documents.select("doc_id", "text", odd_documents["text"].alias("original")), f"{VOCABULARY}.tiktoken")
    for row in byte_bpe.decode_ids(encoded, f"{VOCABULARY}.tiktoken").collect():
        assert row.ids == library.encode_ordinary(row.original or "")
        assert bytes(row.decoded).decode() == (row.original or "")


@pytest.mark.parametrize("mixture", [None, {"a": 0.7, "b": 0.2}])
def test_packing_places_every_token_once(spark, mixture):
    rng = random.Random(1)
    rows = [(i, rng.choice([*ODD[:9], sentence(rng, rng.randrange(400))]), rng.choice("aab") if i % 7 else None) for i in range(200)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    pieces = packing.pack_documents(documents, f"{VOCABULARY}.json", sequence_tokens=128, window_sequences=4, mixture=mixture).collect()
    tokenizer = Tokenizer.from_file(f"{VOCABULARY}.json")
    found, sequences, sources = defaultdict(dict), defaultdict(dict), {row[0]: row[2] for row in rows}
    for p in pieces:
        found[p.doc_id][p.start] = np.frombuffer(p.ids, "<u4").tolist()
        sequences[p.sequence_id][p.offset] = (p.length, sources[p.doc_id])
    for doc_id, text, _ in rows:
        joined = [i for _, ids in sorted(found[doc_id].items()) for i in ids]
        assert joined == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    total = sum(p.length for p in pieces)
    assert len(sequences) == -(-total // 128)
    for parts in sequences.values():
        at = 0
        for offset, (length, _) in sorted(parts.items()):
            assert offset == at
            at += length
    if mixture:
        first = Counter()
        for i in range(4):
            for length, source in sequences[i].values():
                first[source] += length
        assert abs(first["a"] / 512 - 0.7) < 0.01


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(2)
    texts = [sentence(rng, rng.randrange(3, 200)) for _ in range(60)]
    for text in texts[:30]:
        words = text.split()
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(words))
            texts.append(" ".join([*words[:at], "new", *words[at + 1 :]]))
    texts += [texts[0]] * 50 + [texts[1].upper().replace(" ", ",  ")]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    classes = {row.doc_id: row.class_id for row in found.collect()}
    shingles = []
    for text in texts:
        words = re.findall(r"\w+", text.lower())
        shingles.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))})
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    # Weights differ from plain counts only near the threshold.
    assert sum(classes[i] != root[i] for i in range(len(texts))) <= 2
    assert {classes[i] for i in range(len(texts) - 51, len(texts) - 1)} == {classes[0]}


def test_a_near_copy_is_found_however_common_its_text(spark):
    rng = random.Random(7)
    original = sentence(rng, 200)
    near = [*edited_copies(rng, original, 20, 4), *(f"{original} {sentence(rng, 40)}" for _ in range(20))]
    texts = [original] * 300 + near + [sentence(rng, 50) for _ in range(600)]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {row.doc_id for row in found.where("class_id = 0").collect()} == set(range(300 + len(near)))


def test_a_long_chain_of_versions_is_one_class(spark):
    order = list(range(1000))
    random.Random(8).shuffle(order)
    links = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    assert {(row.node, row.component) for row in near_duplicates.components(links).collect()} == {(i, 0) for i in order}


def plain_classes(texts):
    """The least position linked to each text by a plain Jaccard similarity of 0.8 or more of their shingles."""
    ids, rows = {}, []
    for text in texts:
        words = text.split()
        rows.append({ids.setdefault(tuple(words[i : i + 5]), len(ids)) for i in range(max(1, len(words) - 4))})
    holds = np.zeros((len(texts), len(ids)), np.float32)
    for i, row in enumerate(rows):
        holds[i, list(row)] = 1
    shared, sizes = holds @ holds.T, holds.sum(axis=1)
    linked = shared >= 0.8 * (sizes[:, None] + sizes - shared)
    label = np.arange(len(texts))
    while (lower := np.where(linked, label, len(texts)).min(axis=1)).tolist() != label.tolist():
        label = lower
    return label.tolist()


def edited_copies(rng, original, copies, edits):
    """Copies of a text with a few words replaced, each at places of its own."""
    for _ in range(copies):
        words = original.split()
        for at in rng.sample(range(len(words)), edits):
            words[at] = f"new{rng.randrange(10**9)}"
        yield " ".join(words)


def test_all_edited_copies_of_one_text_are_found(spark):
    rng = random.Random(6)
    original = sentence(rng, 200)
    texts = [*edited_copies(rng, original, 500, 3), original, *edited_copies(rng, original, 500, 3)]
    others = [(len(texts) + i, f"{sentence(rng, 8)} {i}") for i in range(9000)]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame([*enumerate(texts), *others], "doc_id long, text string"))
    classes = {row.doc_id: row.class_id for row in found.where(f"doc_id < {len(texts)}").collect()}
    assert [classes[i] for i in range(len(texts))] == plain_classes(texts)


# Made up for this test: addresses and numbers that belong to nobody.
PERSONAL = [
    "a.b@c.de x@y..z q@w.e_r@t.uu @ a@b -@-.- 1.2.3.4.5 999.1.1.1 0010.0.0.255",
    "4111 1111-1111 1111 and 4111111111111112 +1 (988) 555-2485. +12 +1234567+12345678)",
    "é🙂 me@host.example \x01 10.0.0.1",
]


def test_personal_data_equals_plain_patterns(spark):
    def luhn(digits):
        return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0

    def plain(text):
        def spans(pattern, valid):
            return [(m.start(), m.end()) for m in re.finditer(pattern, text) if valid(m.group(), re.sub("[^0-9]", "", m.group()))]

        return {
            "email": spans(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda *_: True),
            "ip": spans(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, _: max(map(int, m.split("."))) <= 255),
            "card": spans(r"[0-9]([\x20-]?[0-9])+", lambda _, d: 16 <= len(d) <= 19 and luhn(d)),
            "phone": spans(r"\+[0-9][\x20().0-9-]+[0-9]", lambda _, d: 8 <= len(d) <= 15),
        }

    rng = random.Random(3)
    texts = PERSONAL + ["".join(rng.choice("a1.@ -+()2é") for _ in range(200)) for _ in range(200)] + ["7" * 30_000, "a." * 30_000 + "@", "+1" + " " * 30_000]
    for row in privacy.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        assert {kind: [tuple(s) for s in row[kind]] for kind in ("email", "ip", "card", "phone")} == plain(row.text)
        if row.doc_id == 2:
            assert row.sanitised.startswith("é🙂 [email] ") and row.sanitised.endswith("[ip]")


def test_a_term_that_only_comes_with_an_address_is_generalised(spark):
    rng = random.Random(4)
    texts = [sentence(rng, 40) for _ in range(300)]
    for i in range(6):
        # Made up: a name that stands beside an address of nobody.
        texts[i] += f" {sentence(rng, 3)} Quorvald wrote from q@mail.example today {sentence(rng, 30)}"
    rows = privacy.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in rows:
        named = [row.text[s.start : s.end] for s in row.term]
        assert ("Quorvald" in named) == (row.doc_id < 6)
        assert "Quorvald" not in row.sanitised and (row.doc_id < 6 or row.sanitised == row.text)


def test_a_name_beside_an_address_mentioned_once_is_generalised(spark):
    rng = random.Random(9)
    texts = [sentence(rng, 60) for _ in range(300)]
    # Made up: a name beside two addresses of nobody, in one text.
    texts[0] += " Quorvald q@mail.example 10.0.0.1"
    row = privacy.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).where("doc_id = 0").first()
    assert [row.text[s.start : s.end] for s in row.term] == ["Quorvald"]
    assert row.sanitised.endswith(" Q. [email] [ip]")


def test_fingerprints_recover_every_difference(spark):
    rng = random.Random(5)
    rows = []
    for i, n in enumerate([0, 1, 2, 10, 30, 100, 1000, 6000]):
        lines = [sentence(rng, 2) for _ in range(n)]
        other = [line for line in lines if rng.random() < 0.5] + lines[:3] + [sentence(rng, 2) for _ in range(n // 2)]
        rows += [(2 * i, "\n".join(lines), "\n".join(other)), (2 * i + 1, "\n".join(lines), "\n".join(lines))]
    found = versions.compare_versions(spark.createDataFrame(rows, "id long, text string, other string"), "text", ["other"])
    for row in found.collect():
        a, b = (set(Counter(text.split("\n")).items()) for text in rows[row.id][1:])
        assert row.near_other == pytest.approx(len(a & b) / len(a | b))
        assert (row.fingerprint == row.fingerprint_other) == (a == b)


def test_held_out_accuracy(spark, sf001):
    documents = {row.doc_id: row for row in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    found = [row for row in language.document_languages(spark, sf001).collect() if row.held_out and documents[row.doc_id].lang]
    assert all((zlib.crc32(str(row.doc_id).encode()) % 4 == 2) == row.held_out for row in found)
    assert np.mean([row.lang_pred == documents[row.doc_id].lang for row in found]) > 0.95
    labels = {row.doc_id: row.quality for row in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    scored = [row for row in quality.document_quality(spark, sf001).collect() if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in scored]) > 0.93


def test_copies_teach_a_language_once(spark):
    rows = [("xx", WORDS[i % 5]) for i in range(500)] + [("yy", WORDS[5])] * 500
    chosen = language.training_texts(spark.createDataFrame(rows, "lang string, text string"), 100)
    assert sorted(map(tuple, chosen.collect())) == sorted(set(rows))


def test_digests_of_tokens(spark, sf001):
    row = byte_bpe.document_tokens(spark, sf001).orderBy("doc_id").first()
    text = spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id").first().text
    assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_sanitised_texts_keep_control_characters(spark):
    # Made-up text that holds the characters used inside as marks.
    texts = ["\x01a\x02 b\x03", "\x02mail a.b@example.com\x01 now\x01", "\x01" * 3, "c@example.org\x02"]
    rows = privacy.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {row.doc_id: row for row in rows}
    assert [found[i].sanitised for i in range(4)] == [texts[0], "\x02mail [email]\x01 now\x01", texts[2], "[email]\x02"]
    assert [(s.start, s.end) for s in found[1].email] == [(6, 21)]


def test_tokens_before_each_part(spark):
    """Over several runs of parts, with parts that a queue skips."""
    rows = [(queue, part, part % 7 + 1) for queue, step in (("=a", 1), ("=b", 613), ("", 2999)) for part in range(0, 3000, step)]
    found = packing.tokens_before(spark.createDataFrame(rows, "queue string, part int, tokens long")).collect()
    totals, expected = {}, set()
    for queue, part, tokens in rows:
        expected.add((queue, part, totals.get(queue, 0)))
        totals[queue] = totals.get(queue, 0) + tokens
    assert len(found) == len(rows) and {tuple(row) for row in found} == expected
