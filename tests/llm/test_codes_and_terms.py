"""Byte-level BPE, vector codes and source divergence against plain Python on small made-up rows."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventkeel.llm import byte_pairs, source_divergence, vector_codes

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


# ---------------------------------------------------------------- byte-level BPE

def merged_one_by_one(vocabulary, word):
    """Ids of a word by looking for the lowest-ranked pair again after every merge."""
    if word in vocabulary.rank:
        return [vocabulary.rank[word]]
    parts = [bytes([b]) for b in word]
    while True:
        pairs = [(vocabulary.rank.get(a + b, 1 << 30), k) for k, (a, b) in enumerate(zip(parts, parts[1:]))]
        if not pairs or min(pairs)[0] == 1 << 30:
            return [vocabulary.rank[part] for part in parts]
        k = min(pairs)[1]
        parts[k:k + 2] = [parts[k] + parts[k + 1]]


def odd_texts():
    draw = random.Random(5)
    letters = ("abcdefghijklmnopqrstuvwxyz", "aab", "th e", "héßüÄ東京\U0001f600 \n\t\r\x00\x1c\xa0", "0123#$|'stre ", "ing tion")
    return ["", " ", "\n\n  x", "it's we'll <|endoftext|>", "a" * 999] + [
        "".join(draw.choice(own) for _ in range(draw.randint(1, 60))) for own in letters for _ in range(300)]


def test_replayed_merges_equal_merging_word_by_word():
    vocabulary = byte_pairs.Vocabulary(RANKS)
    texts = odd_texts()
    for text, ids in zip(texts, vocabulary.encode(texts)):
        want = [i for word in vocabulary.words(text) for i in merged_one_by_one(vocabulary, word.encode())]
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert vocabulary.decode(ids) == text.encode()


def test_a_pair_of_lower_rank_interrupts_the_replay():
    """Here the merge of a and b makes a pair that ranks before it; the second ab must wait for that pair."""
    vocabulary = byte_pairs.Vocabulary(RANKS)
    tokens = [bytes([b]) for b in range(256)] + [b"bab", b"abb", b"ab", b"ba"]
    vocabulary.rank = {token: rank for rank, token in enumerate(tokens)}
    vocabulary.token = tokens
    vocabulary.of_byte = np.arange(256)
    vocabulary.of_two = np.array([vocabulary.rank.get(bytes([a, b]), -1) for a in range(256) for b in range(256)])
    for word in ("abbab", "ababab", "abbabbab", "babab", "bbabbaab"):
        assert np.frombuffer(vocabulary.encode([word])[0], "<u4").tolist() == merged_one_by_one(vocabulary, word.encode())


def test_encoding_is_the_same_with_little_memory(monkeypatch):
    texts = odd_texts()
    want = byte_pairs.Vocabulary(RANKS).encode(texts)
    monkeypatch.setattr(byte_pairs, "KNOWN_CHARS", 50)
    vocabulary = byte_pairs.Vocabulary(RANKS)
    assert [vocabulary.encode([text])[0] for text in texts] == want


def test_documents_survive_encoding_and_decoding(spark):
    rows = [(k, text, b"x", "y") for k, text in enumerate([None, "", "one", "one", "word " * 50_000])] + [(None, "no id", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids binary, id string")
    encoded = byte_pairs.encode(docs, RANKS)
    got = byte_pairs.decode(encoded.withColumn("decoded", F.lit(1)), RANKS).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.decoded.decode()) for r in got) == sorted(
        (r[0] is None, r[0] or 0, r[1] or "") for r in rows)
    assert byte_pairs.encode(docs.limit(0), RANKS).count() == 0


# ---------------------------------------------------------------- vector codes

def plain_codes(rows, parts, entries, rounds):
    """(code, error) per row and the codebooks, with lists of whole numbers."""
    def floor(x):
        return int(x * vector_codes.SCALE // 1)

    cut = [[[floor(x) for x in v[k * len(v) // parts:(k + 1) * len(v) // parts]] for k in range(parts)] for v in rows]
    books = [[vector[k] for vector in cut[:entries]] for k in range(parts)]

    def best(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for k, book in enumerate(books):
            near = defaultdict(list)
            for vector in cut:
                near[best(vector[k], book)[1]].append(vector[k])
            books[k] = [[sum(xs) // len(near[i]) for xs in zip(*near[i])] if near[i] else entry for i, entry in enumerate(book)]
    found = [[best(vector[k], books[k]) for k in range(parts)] for vector in cut]
    return [("".join(f"{i:02x}" for _, i in own), sum(d for d, _ in own)) for own in found], books


def test_codes_equal_plain_python(spark):
    draw = random.Random(3)
    vectors = [[round(draw.gauss(0, 1), 1) for _ in range(8)] for _ in range(60)]
    vectors[20:30] = [vectors[0]] * 10  # ties and repeated rows
    rows = [(k, v, k % 3 or None, "x", 1.0) for k, v in enumerate(vectors)]
    rows += [(100, None, 1, "x", 1.0), (101, [None, *vectors[0][1:]], 1, "x", 1.0), (102, [float("nan"), *vectors[0][1:]], 1, "x", 1.0),
             (103, [float("-inf"), *vectors[0][1:]], 1, "x", 1.0), (104, [], 1, "x", 1.0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, code string, id double").repartition(3)
    got = {r.vec_id: r for r in vector_codes.compress(table, parts=4, entries=5, rounds=3).collect()}
    want, books = plain_codes(vectors, 4, 5, 3)
    assert {k: (r.code, r.error) for k, r in got.items()} == dict(enumerate(want))
    by_label = Counter()
    for k, (_, error) in enumerate(want):
        by_label[k % 3] += error
    assert all(r.label_error == by_label[k % 3] for k, r in got.items())
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    assert {r.codebooks_sha256 for r in got.values()} == {digest}


def test_few_and_huge_vectors_are_coded(spark):
    schema = "vec_id long, embedding array<double>, label string"
    assert vector_codes.compress(spark.createDataFrame([], schema)).count() == 0
    rows = spark.createDataFrame([(1, [1e300] * 8, None), (None, [0.5] * 8, "a")], schema)
    assert sorted(r.error for r in vector_codes.compress(rows).collect()) == [0, 0]
    with pytest.raises(ValueError, match="do not divide"):
        vector_codes.compress(spark.createDataFrame([(1, [0.5] * 9, None)], schema))


# ---------------------------------------------------------------- source divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_divergence(rows, least, top):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))

    result = []
    for lang in documents:
        kept = [term for term, n in documents[lang].items() if n >= least]
        own = {source: counts[at, source] for at, source in counts if at == lang}

        def shares(count):
            total = sum(count[term] for term in kept)
            return {term: 1 + 10 ** 9 * (count[term] + 5) // (total + 5 * len(kept)) for term in kept}

        p, q = {source: shares(count) for source, count in own.items()}, shares(sum(own.values(), Counter()))
        for source, count in own.items():
            pair = [(sum(abs(p[source][t] - p[other][t]) for t in kept), other) for other in own if other != source]
            term = [(p[source][t] - q[t], t) for t in kept if count[t] and p[source][t] > q[t]]
            for part, found, most in (("pair", pair, None), ("term", term, top)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                result += [(lang, source, part, item, value, k) for k, (value, item) in enumerate(found[:most], 1)]
    return sorted(result)


def test_divergence_equals_plain_python(spark):
    draw = random.Random(8)
    terms = ["a", "Ab", "abcdefgh", "abcdefghi", "abcdefghijklmnop", "abcdefghijklmnopq", "abcdefghijklmnopr", "größe", "東京", "\U0001f600" * 9, "É", "é",
             "x" * 5000, "zebra", "abcdefgi"]
    rows = [(" ".join(draw.choices(terms, weights=range(len(terms), 0, -1), k=draw.randint(0, 30))) + draw.choice(("", "1x_y-z", "\n")),
             draw.choice(("en", "en", "de", None)), draw.choice(("a", "b", "ü", None))) for _ in range(400)]
    rows += [(None, "en", "silent"), ("", "fr", "p"), ("rare", "fr", "q"), *rows[:20]]
    docs = spark.createDataFrame([(*row, 1, "n") for row in rows], "text string, lang string, source string, n long, term string")
    got = sorted(map(tuple, source_divergence.divergence(docs.repartition(3), least_documents=10, top_terms=4).collect()))
    assert got == plain_divergence(rows, 10, 4)
    assert source_divergence.divergence(docs.limit(0)).count() == 0
