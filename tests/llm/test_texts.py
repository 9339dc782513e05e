"""Secrets, quality, language model, tokens and pieces on small built texts."""

import math
import os
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reviewlake.llm import language_model, pieces, quality, secrets, token_counts

ODD_TEXTS = ["", None, " ", "a", "The  cat\n\nsat\ton ▁ the é梦𝔘 mat. ", "x" * 30_000, "don't 12 !!\r\n", "\u0085   thin", "the cat " * 40]


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_secret_spans(spark):
    # All credentials are made up for this test.
    texts = ["é password = 'hunter22' and Token:abc", "AKIA" + "Z9" * 8 + " AKIASHORT", "x " + "0af3" * 6 + " beef",
             "secret: token: abcdefgh", None, "key 9fKq2LxT7vBn4RzW8mYc3HdP ok", "id 123e4567-e89b-12d3-a456-426614174000 " + "abcdefghij1" * 3]
    found = {r.doc_id: ([(s.kind, s.start, s.end) for s in r.base], [(s.kind, s.start, s.end) for s in r.added])
             for r in secrets.find_secrets(documents(spark, texts)).collect()}
    assert found == {0: ([("assign", 2, 22)], []), 1: ([("access", 0, 20)], []), 2: ([("hex", 2, 26)], []), 3: ([], []),
                     4: ([], []), 5: ([], [("random", 4, 28)]), 6: ([], [])}


#: The patterns of secrets for Python's own matcher: group and least length of it.
PLAIN_PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]+", 0, 24)}


def test_spans_of_patterns_equal_a_plain_search(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    found = {r.doc_id: {(s.kind, s.start, s.end) for s in r.base} for r in secrets.find_secrets(docs).collect()}
    assert any(found.values())
    assert found == {i: {(kind, *m.span()) for kind, (regex, group, least) in PLAIN_PATTERNS.items()
                         for m in re.finditer(regex, text) if len(m[group]) >= least} for i, text in texts.items()}


def test_a_text_full_of_secrets(spark):
    # Made up for this test: hexadecimal strings between random ones, one of them in an assignment.
    rng = random.Random(3)
    words = ["".join(rng.choices("0123456789abcdef" if i % 2 else string.ascii_letters + string.digits, k=32)) for i in range(9999)]
    text = "token=" + " ".join(words)
    row = secrets.find_secrets(documents(spark, [text])).first()
    assert [(s.start, s.end) for s in row.base] == [(0, 38)] + [(6 + 33 * i, 38 + 33 * i) for i in range(1, 9999, 2)]
    random_ones = {6 + 33 * i for i in range(2, 9999, 2)}
    assert {s.start for s in row.added} <= random_ones and len(row.added) > 0.98 * len(random_ones)


def test_secrets_of_an_empty_table_with_clashing_columns(spark):
    docs = documents(spark, ["AKIA" + "Z9" * 8]).selectExpr("*", "1 AS base", "2 AS added", "3 AS span")
    assert secrets.find_secrets(docs).first().base[0].kind == "access"
    assert secrets.find_secrets(docs.limit(0)).collect() == []


def found_share(spark, letters, length, form="{}"):
    """How many of 1,000 random strings are found. They are made up for the test."""
    rng = random.Random(length)
    texts = ["see " + form.format("".join(rng.choices(letters, k=length))) + " now" for _ in range(1000)]
    return secrets.find_secrets(documents(spark, texts)).where("size(base) + size(added) > 0").count() / 1000


def test_random_keys_with_slashes_are_found_and_paths_are_not(spark):
    base64 = string.ascii_letters + string.digits + "+/"
    assert found_share(spark, base64, 64) > 0.97 and found_share(spark, base64, 86) > 0.97
    assert found_share(spark, string.ascii_letters + string.digits, 24, "https://host.test/services/T024/B024/{}") > 0.95
    paths = ["/usr/local/share/applications/readme", "com/example2024/projects/ReportFinal2023/index", "/blog/2024/05/17/how-to-bake-bread"]
    assert secrets.find_secrets(documents(spark, paths)).where("size(added) > 0").isEmpty()


def test_random_keys_of_any_letters_are_found_and_names_are_not(spark):
    for letters in (string.ascii_lowercase + string.digits, string.ascii_uppercase + "234567", string.ascii_letters):
        assert found_share(spark, letters, 20) > 0.9 and found_share(spark, letters, 24) > 0.93
    names = ["getInternationalAddressBook", "AbstractSingletonProxyFactoryBean", "a-long-line-of-hyphenated-Words", "internationalization2"]
    assert secrets.find_secrets(documents(spark, names)).where("size(added) > 0").isEmpty()


def test_window_entropy(spark):
    def entropy(text):
        windows = [text[i : i + 5] for i in range(max(1, len(text) - 4))]
        return max(-sum(n / len(w) * math.log2(n / len(w)) for n in Counter(w).values()) for w in windows)

    texts = ["a", "aaaaaaa", "abcab", "aabbccddeeff", "aaaabcdeaaaa"]
    got = documents(spark, texts).select(secrets.window_entropy(F.col("text"), 5)).collect()
    assert [r[0] for r in got] == pytest.approx([entropy(t) for t in texts], abs=1e-9)


def test_quality_rules_tell_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    model = quality.learn_quality(docs, labels)
    scored = quality.score_documents(docs, model).join(labels, "doc_id").where("crc32(cast(doc_id AS string)) % 5 = 0")
    right = scored.where((F.col("score") >= quality.ACCEPT_SCORE).cast("int") == F.col("quality")).count()
    assert right >= 0.95 * scored.count() > 0
    odd = documents(spark, ODD_TEXTS).withColumn("digit_share", F.lit("clash"))
    assert quality.score_documents(odd, model).where("score BETWEEN 0 AND 1").count() == len(ODD_TEXTS)
    assert quality.keep_good(odd, model).columns == odd.columns


def test_labels_of_one_kind_give_a_constant(spark):
    labels = spark.createDataFrame([(i, 1) for i in range(20)], "doc_id long, quality int")
    model = quality.learn_quality(documents(spark, ["some text"] * 20), labels)
    assert model.rules == () and model.intercept > 0


def test_language_model(spark):
    texts = [*ODD_TEXTS, *["new york is a city", "the new york times"] * 30]
    docs = documents(spark, texts)
    rows = language_model.score_texts(docs, F.col("doc_id") % 5 != 0).collect()
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")) + [None] for t in texts]
    counts = Counter(w for i, words in enumerate(tokens) if i % 5 for w in words)
    total = sum(counts.values()) + len(counts) + 1
    assert len(rows) == len(texts)
    for r in rows:
        words = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), sum(counts.values()))
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / total) for w in words))
    # "york" is likely after "new".
    assert all(r.score > r.base_score for r in rows if "new york" in (texts[r.doc_id] or ""))


def test_language_model_keeps_rare_word_sequences_of_a_large_corpus(spark, monkeypatch):
    """Among 200,000 other tokens, sequences that occur once still count, in slices of any size."""
    common = ["filler " * 1000] * 200
    rare = ["blue mouse drinks", "green horse sings", "red goat writes"]
    texts = [*common, *rare, "blue mouse drinks", "blue horse writes", "red mouse drinks"]
    docs, found = documents(spark, texts), []
    for size in (language_model.SLICE_BYTES, 100_000):
        monkeypatch.setattr(language_model, "SLICE_BYTES", size)
        found.append({r.doc_id: r.score for r in language_model.score_texts(docs, F.col("doc_id") < 203).collect()})
    seen, mixed, pair = (found[0][i] for i in (203, 204, 205))
    assert seen > pair + 0.1 and pair > mixed + 0.1
    assert found[0] == pytest.approx(found[1])


def test_language_model_equals_a_plain_one(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices("abcdefgh", weights=range(1, 9), k=rng.randrange(12))) for _ in range(300)]
    texts[200:220] = texts[:20]
    rows = language_model.score_texts(documents(spark, texts), F.col("doc_id") < 200).collect()
    grams = {i: [((None, None, *t.split(), None)[max(0, e - n) : e]) for e in range(3, len(t.split()) + 4) for n in (1, 2, 3)]
             for i, t in enumerate(texts)}
    counts = Counter(g for i in range(200) for g in grams[i])
    total = sum(n for g, n in counts.items() if len(g) == 1)
    kinds = sum(len(g) == 1 for g in counts)
    # Before a text is its end, as often as there are texts.
    context = lambda g: counts[(None,)] if set(g) == {None} else counts[g]

    def log10(i, strengths, without):
        result = 0
        for single, pair, triple in zip(*[iter(grams[i])] * 3, strict=True):
            p = (counts[single] + 1 - without) / (total + kinds + 1 - without)
            for gram, s in zip((pair, triple), strengths, strict=True):
                p = (counts[gram] - without + s * p) / (context(gram[:-1]) - without + s)
            result += math.log10(p)
        return result

    best = max(language_model.STRENGTHS, key=lambda s: sum(log10(i, s, 1) for i in range(200)))
    assert {r.doc_id: r.score for r in rows} == pytest.approx({i: log10(i, best, 0) for i in range(300)}, rel=1e-5)


def test_language_model_of_an_empty_table_with_clashing_columns(spark):
    docs = documents(spark, ["a b", "a c"]).selectExpr("*", "1 AS slice", "2 AS trained", "3 AS score")
    assert language_model.score_texts(docs, F.lit(True)).count() == 2
    assert language_model.score_texts(docs.limit(0), F.lit(True)).collect() == []


def test_language_model_without_training_rows(spark):
    rows = language_model.score_texts(documents(spark, ["a b", None]), F.lit(False)).collect()
    assert [(r.base_score, r.train_tokens) for r in rows] == [(0, 0), (0, 0)]


def test_token_counts_equal_the_library_and_fill_the_cache(spark, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        spec = file.read()
    library = Tokenizer.from_file(path)
    texts = [*ODD_TEXTS, "before <|endoftext|>  after", "a"]
    expected = {i: len(library.encode(t or "", add_special_tokens=False)) for i, t in enumerate(texts)}
    for _ in range(2):
        assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(documents(spark, texts), spec, scratch).collect()} == expected
    assert spark.read.parquet(scratch).count() == len({t or "" for t in texts})


def test_token_counts_of_endless_white_space(spark, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        spec = file.read()
    library, n = Tokenizer.from_file(path), 1_000_000
    texts = [" " * n, "\n" * n, "\t" * n + "word", "word" + " \n" * n + " word", "ab" * n, "é" * n]
    found = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(documents(spark, texts), spec, scratch).collect()}
    assert found == {i: len(library.encode(t, add_special_tokens=False)) for i, t in enumerate(texts)}


def test_token_counts_of_an_empty_table_with_clashing_columns(spark, scratch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        spec = file.read()
    docs = spark.createDataFrame([(1, "a b", "x", 5)], "doc_id long, text string, digest string, n_tokens int")
    assert token_counts.count_tokens(docs.where("doc_id = 2"), spec, scratch).count() == 0
    assert [tuple(r) for r in token_counts.count_tokens(docs, spec, scratch).collect()] == [(1, 3, 2)]


def test_quality_takes_any_extra_column(spark):
    docs = spark.createDataFrame([(i, "good words here " * 9 if i % 2 else "$$ 11 @@", "x", i, "y") for i in range(60)],
                                 "doc_id long, text string, label string, _id int, quality string")
    labels = spark.createDataFrame([(i, i % 2, "z") for i in range(60)], "doc_id long, quality int, text string")
    model = quality.learn_quality(docs, labels)
    assert quality.keep_good(docs, model).select("doc_id", "label", "_id").collect() == [(i, "x", i) for i in range(1, 60, 2)]
    assert quality.score_documents(docs.where("doc_id > 99"), model).count() == 0


def test_pieces_decode_to_the_text(spark):
    table = pieces.PieceTable.from_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = pieces.encode(documents(spark, ODD_TEXTS), table)
    assert encoded.where("NOT restored OR n_pieces <> size(pieces)").isEmpty()
    assert {r.doc_id: r.text for r in pieces.decode(encoded, table).collect()} == {i: t or "" for i, t in enumerate(ODD_TEXTS)}


def test_pieces_are_the_best_path():
    table = pieces.PieceTable.from_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    score = {table.spelled[i]: s for i, s in zip(table.ids, table.scores, strict=True)}

    def best(text):
        top = [0.0] + [-math.inf] * len(text)
        for end in range(1, len(text) + 1):
            top[end] = max(top[start] + score.get(text[start:end].encode(), -math.inf) for start in range(max(0, end - 16), end))
        return top[-1]

    texts = ["unbelievable", "the antidisestablishment", "zzzyx strengths"]
    ids, counts = pieces._encode_texts(texts, table, pieces._prefilter(table))
    start = 0
    for text, n in zip(texts, counts, strict=True):
        assert sum(score[table.spelled[i]] for i in ids[start : start + n]) == pytest.approx(best(" " + text))
        start += n
