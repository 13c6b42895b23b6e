"""Token counts, collocations and spelling variants equal plain Python on small
rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from framestream.llm import bloom, phrases, queries, spelling, token_counts
from tests.llm.conftest import prose


@pytest.fixture(scope="module")
def tokenizer_path():
    return queries.tokenizer_file("byte_bpe_50k.json")


def test_token_counts_equal_the_tokenizer(spark, odd_docs, no_docs, tokenizer_path):
    from tokenizers import Tokenizer

    texts = [
        "it's  two\t\nlines \n\n end ", "a <|endoftext|> b<|endoftext|>", "new letter ՘x and ࢏1", "x\x1cy\x85z  w", "²½ ①٣ ǅ'll'LL", "\r\n" * 9,
    ]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string"))
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = Counter((i, len((text or "").encode()), len(tokenizer.encode(text or "", add_special_tokens=False).ids)) for i, text in docs.collect())
    assert Counter(map(tuple, token_counts.count_tokens(docs, tokenizer_path).collect())) == expected
    assert token_counts.count_tokens(odd_docs, tokenizer_path).count() == odd_docs.count()
    assert token_counts.count_tokens(no_docs, tokenizer_path).count() == 0


def test_counts_do_not_depend_on_the_table(spark, tokenizer_path):
    texts = [prose(i, 50) for i in range(20)]
    lengths = token_counts.TokenLengths(tokenizer_path)
    expected = lengths.encode(texts)
    assert lengths.counts(texts, {}) == expected
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    table = token_counts.frequent_lengths(rows, tokenizer_path, max_docs=3)
    assert table and all(lengths.encode([word]) == [n] for word, n in table.items())
    other = token_counts.TokenLengths(tokenizer_path)
    other.known.update(table)
    assert other.counts(texts, table) == expected


def collocations_by_hand(rows, support, top, percent=100):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").encode().lower().decode()):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, seen in counts.items():
        frequent = {p: n for p, n in seen.items() if len(p) > 1 and n >= support}
        held = {p[i : i + k] for p, n in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * n >= percent * seen[p[i : i + k]]}
        scored = []
        for p, a in frequent.items():
            if p not in held:
                score, _, l, r = min((1000 * a * total[lang] // (seen[p[:k]] * seen[p[k:]]), k, seen[p[:k]], seen[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard_bytes", [2_000, 16_000_000])
def test_collocations_equal_brute_force(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(phrases, "SHARD_BYTES", shard_bytes)
    r, langs = random.Random(3), ["en", "de", None]
    words = "new york city in The of Ärger a b c".split() + ["x,", "y.\n", "z\t"]
    rows = [(langs[i % 3], " ".join(r.choices(words, k=r.randrange(60)))) for i in range(300)]
    rows += [("en", "one long phrase here again")] * 40 + [("en", None), (None, ""), ("fr", " \n"), ("xx", "hot " * 900)]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("n", F.lit(1)).withColumn("words", F.lit("clash")).repartition(5)
    got = phrases.collocations(docs, support=20, top=50).collect()
    assert sorted(map(tuple, got)) == collocations_by_hand(rows, 20, 50)


def test_strong_collocations_need_no_count_of_frequent_phrases(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_BYTES", 2_000)
    monkeypatch.setattr(phrases, "frequent_phrases", lambda *_: pytest.fail("all frequent phrases were counted"))
    r, strong = random.Random(5), [f"left{i} right{i}" for i in range(6)] + [f"start{i} of end{i}" for i in range(4)] + ["one two three"]
    rows = [(lang, f"{' '.join(r.choices(['the', 'of', 'and', 'to'], k=6))} {phrase} {r.choice(['the', 'of'])}") for lang in ("en", None) for phrase in strong for _ in range(25)]
    got = phrases.collocations(spark.createDataFrame(rows, "lang string, text string").repartition(3), support=20, top=8).collect()
    assert sorted(map(tuple, got)) == collocations_by_hand(rows, 20, 8)


def test_counting_phrases_takes_little_memory():
    r = random.Random(1)
    texts = pa.array([" ".join(str(r.randrange(50_000)) for _ in range(400)) for _ in range(1_000)])
    tracemalloc.start()
    try:
        shard = phrases.Shard(texts, np.zeros(len(texts), np.int64))
        assert sum(counts.sum() for _, _, counts, _ in shard.count(lambda size, langs, counts, hashes: counts >= 1)) == 1_000 * (400 + 399 + 398 + 397 + 396)
        assert tracemalloc.get_traced_memory()[1] < 26 * pc.sum(pc.binary_length(texts)).as_py()
    finally:
        tracemalloc.stop()


def test_no_collocations_without_words(spark, no_docs, odd_docs):
    assert phrases.collocations(no_docs.withColumn("lang", F.lit("en"))).count() == 0
    assert phrases.collocations(odd_docs.withColumn("lang", F.lit(None).cast("string")), support=10**9).count() == 0


def variants_by_hand(texts):
    upper = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = Counter(w.translate(upper) for text in texts for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    known = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    around = {w: [v for v in known if near(w, v)] for w in known}
    best = {w: min(v, key=lambda x: (-known[x], x)) for w, v in around.items() if v}
    form = {w: v for w, v in best.items() if known[v] >= 10 * known[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(around[w]), known.get(form.get(w))) for w, n in known.items()}


@pytest.mark.parametrize("slices_at_once", [1, 32])
def test_variants_equal_brute_force(spark, monkeypatch, slices_at_once):
    monkeypatch.setattr(spelling, "SLICES_AT_ONCE", slices_at_once)
    monkeypatch.setattr(spelling, "SLICE_BLOCKS", 4)
    monkeypatch.setattr(bloom, "SLICE_BLOCKS", 4)
    r, texts = random.Random(8), [None, "", "short words only", "Überfall überfall ÜBERFALL"]
    for word in ("Harbours", "ladders", "lladders", "aaaaaaaa", "straßenbahn", "überfall"):
        texts += [word] * 220
        for _ in range(12):
            i, letter = r.randrange(len(word)), r.choice("aeßü")
            other = r.choice([word[:i] + word[i + 1 :], word[:i] + letter + word[i:], word[:i] + letter + word[i + 1 :]])
            texts += [other] * r.choice([1, 2, 21])
            texts += [other + letter] * 2
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string").repartition(4)
    assert set(map(tuple, spelling.spelling_variants(docs).collect())) == variants_by_hand(texts)


def test_no_variants_without_words(no_docs):
    assert spelling.spelling_variants(no_docs).count() == 0


def test_filters_hold_every_key(spark):
    keys = spark.range(5_000).select((F.col("id") % 3).cast("int").alias("shard"), F.xxhash64("id").alias("hash"))
    n_blocks = {shard: 700 for shard in range(3)}
    filters = bloom.join_slices(bloom.filter_slices(keys, n_blocks).collect(), n_blocks)
    held = keys.toPandas()
    for shard, own in held.groupby("shard"):
        assert filters[shard].may_hold(own["hash"].to_numpy().view("uint64")).all()
    others = spark.range(10**6, 10**6 + 5_000).select(F.xxhash64("id").alias("hash")).toPandas()["hash"].to_numpy().view("uint64")
    assert filters[0].may_hold(others).mean() < 0.02


def test_documents_give_the_columns_of_the_reports(spark, odd_docs, scratch_dir):
    odd_docs.withColumn("lang", F.lit("en")).write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    counted = queries.document_token_counts(spark, scratch_dir)
    assert counted.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    assert {r["over_limit"] for r in counted.where("doc_id IN (0, 8)").collect()} == {False, True}
    assert queries.document_phrases(spark, scratch_dir).dtypes == [
        ("lang", "string"), ("rank", "int"), ("phrase", "string"), ("a", "bigint"), ("l", "bigint"), ("r", "bigint"), ("n", "bigint"), ("score", "bigint"),
    ]
