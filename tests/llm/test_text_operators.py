"""Corpus operators against brute-force versions, on small rows with odd ones among them.

All texts, credentials and URLs here are made up for the tests.
"""

from __future__ import annotations

import itertools
import math
import random
import re
import zlib

import numpy as np
import pytest

from padron.llm import lm_scoring, near_duplicates, packing, quality, secret_scan, token_counts, token_files, toxicity, url_filter
from padron.llm.decontamination import BlockMaxIndex, benchmark_matches, overlap
from padron.llm.text import plain_words, possible_matches
from padron.llm.tokenizing import TextEncoder, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, part string"
rng = random.Random(5)
WORDS = ["ba", "keto", "lum", "dorim", "sa", "ventu", "pri", "oxa", "mel", "tundra", "quill", "fen"]


def prose(n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def base() -> str:
    return prose(200)


@pytest.fixture(scope="module")
def rows(base):
    words = base.split()
    near = " ".join(words[:100] + ["changed"] + words[101:])
    texts = [base, near, base.upper(), None, "", " \n ", "one two", "One  two", prose(3000), "# $ % " * 80, prose(80), "é ñ 日本 \u0301x"]
    made = [(i, t, "en" if i % 2 else None, "s", len(t or ""), "x") for i, t in enumerate(texts)]
    return made + [made[10], (None, prose(60), None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_encoder_gives_the_ids_of_the_tokenizer(rows):
    encoder = TextEncoder(tokenizer_file("word_bpe_49k.json"))
    odd = ["It's 'still İ ½ a²b _x_ don'T", "a\xa0b", "Σας", "<|endoftext|> x", "''s 'S'll x'd're.'s", "12'd 'l", "x" * 3000]
    assert encoder.merges is not None
    for text in odd + [r[1] or "" for r in rows]:
        assert encoder.encode(text).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_places_every_token_once(docs, empty, rows):
    path = tokenizer_file("word_bpe_49k.json")
    found = packing.pack_documents(docs, path).toPandas()
    encoder = TextEncoder(path)
    assert found["length"].sum() == sum(len(encoder.encode(r[1])) + 1 for r in rows)
    for _, own in found.sort_values("offset").groupby("sequence_id"):
        assert own["length"].sum() <= 4096
        assert (own["offset"].to_numpy() == np.cumsum([0, *own["length"][:-1]])).all()
    assert packing.pack_documents(empty, path).count() == 0


@pytest.mark.parametrize("by", ["norm", "dot"])
def test_best_fit_respects_every_capacity(by):
    lengths = np.array(sorted((rng.randint(1, 60) for _ in range(400)), reverse=True))
    limit = packing.Capacity(100, 4, 5000)
    sequence, _ = packing.best_fit(lengths, limit, by)
    for s in range(sequence.max() + 1):
        own = lengths[sequence == s]
        assert own.sum() <= 100 and len(own) <= 4 and (own**2).sum() <= 5000


def test_token_files_round_trip(spark, docs, empty, rows, tmp_path):
    path = tokenizer_file("word_bpe_49k.json")
    token_files.write_token_files(docs, str(tmp_path / "a"), path, block_ids=500)
    found = token_files.read_token_files(spark, str(tmp_path / "a")).toPandas().sort_values("start")
    encoder, start = TextEncoder(path), 0
    crc = lambda text: zlib.crc32(np.append(encoder.encode(text), 2).astype("<u4").tobytes())
    assert sorted(found["ids_crc32"]) == sorted(crc(r[1]) for r in rows)
    for at, size in zip(found["start"], found["n_tokens"]):
        assert at == start
        start += size
    assert found["doc_id"].dropna().is_monotonic_increasing
    token_files.write_token_files(empty, str(tmp_path / "b"), path)
    assert token_files.read_token_files(spark, str(tmp_path / "b")).count() == 0


@pytest.mark.parametrize("offsets", [[], [0], [5], [1, 1, 7], list(np.cumsum([rng.randint(0, 900) for _ in range(1500)]))])
def test_boundaries_are_exact_and_small(offsets):
    coded = token_files.Boundaries.encode(np.array(offsets, np.int64))
    kept = token_files.Boundaries(coded)
    assert kept.offsets().tolist() == [kept.offset(i) for i in range(len(offsets))] == list(offsets)
    assert len(coded) < 40 + 2 * len(offsets)


def test_secrets_match_plain_regular_expressions(docs, empty):
    pieces = ["token", "secret=", "AKIA", "ABCDEFGHIJKL12", "deadbeef" * 4, ":", " = ", "'", "pass", "word", "é", "0123", "Api_Key", "xyz/12345", " ", "\n"]
    plain = [("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
             ("access", "AKIA[A-Z0-9]+", 0, 16), ("hex", "[0-9a-f]+", 0, 32)]
    scan = secret_scan.scanner(secret_scan.RULES)
    for _ in range(400):
        text = "".join(rng.choice(pieces) for _ in range(12))
        wanted = sorted((m.start(), i, m.end()) for i, (_, p, g, least) in enumerate(plain)
                        for m in re.finditer(p, text, re.ASCII) if len(m[g]) >= least)
        assert [(a, r, b) for a, b, r in scan.spans(text) if r < 3] == wanted
    assert secret_scan.find_secrets(docs).count() == docs.count()
    assert secret_scan.find_secrets(empty).count() == 0


def test_redaction_keeps_columns_and_other_texts(spark, docs):
    made_up = "é token = abcdefgh12 end"
    found = secret_scan.redact(docs.union(spark.createDataFrame([(99, made_up, "en", "s", len(made_up), "x")], SCHEMA)))
    assert found.columns == docs.columns
    last = found.where("doc_id = 99").first()
    assert (last["text"], last["n_chars"]) == ("é [secret] end", 14)
    assert found.where("doc_id = 3").first()["text"] is None


def test_quality_counts_and_verdicts(spark, docs, empty):
    text = "a b c\na b c\n\n x# a b c\nx#"
    assert quality.text_counts(text) == (11, 13, 2, 1, 11)
    assert quality.text_counts(None) == (0, 0, 0, 0, 0)
    found = {r["doc_id"]: r for r in quality.judge_quality(docs).collect()}
    assert found[0]["kept"] and found[8]["kept"]
    assert found[3]["base_failed"] and found[9]["base_failed"]
    assert quality.judge_quality(docs).count() == docs.count() and quality.judge_quality(empty).count() == 0
    junk = " ".join(w + "%%%" for w in prose(120).split())
    many = [(i, junk if i == 7 else prose(rng.randint(60, 300)), "en", "s", 0, "x") for i in range(150)]
    judged = quality.judge_quality(spark.createDataFrame(many, SCHEMA)).where("not kept").collect()
    assert [r["doc_id"] for r in judged] == [7]


def test_near_duplicates_match_all_pairs(spark, docs, empty):
    start = prose(150).split()
    texts = []
    for _ in range(60):
        copy = list(start)
        for _ in range(rng.randint(0, 8)):
            copy[rng.randrange(len(copy))] = rng.choice(WORDS)
        texts.append(" ".join(copy))
    texts += [prose(40), None, "", "a b", "A  b"]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    sets = [near_duplicates.shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        both = len(np.intersect1d(sets[i], sets[j]))
        if both and 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both):
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == dict(enumerate(group))
    own = {r["doc_id"]: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert own[1]["component_id"] == own[2]["component_id"] == 0 and own[7]["component_id"] == 6
    assert own[3]["kept"] and own[4]["kept"] and own[None]["component_id"] is None
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_possible_matches_keep_every_match_and_few_other_rows(spark):
    """Rows that cannot match are left out before a join deals the others by key."""
    rows = spark.range(-50_000, 50_000).selectExpr("id", "id * 7919 as key", "'text' as text")
    wanted = rows.where("id % 4 = 0").select("key")
    kept = possible_matches(rows, wanted, "key")
    assert kept.columns == rows.columns
    assert kept.join(wanted, "key").count() == 25_000
    assert kept.count() < 25_000 + 0.03 * 75_000
    assert possible_matches(rows, wanted.limit(0), "key").count() == 0
    crowded = possible_matches(rows, wanted, "key", most_words=64)
    assert crowded.join(wanted, "key").count() == 25_000


@pytest.mark.parametrize("small_key, block", [(20, 500_000), (2, 2_000)])
def test_rows_with_null_and_repeated_ids_are_judged_by_their_texts(spark, small_key, block):
    texts = [prose(80) for _ in range(12)]
    near = lambda text: " ".join(text.split()[:-2] + ["x"])
    rows = [(i % 4, text) for i, text in enumerate(texts)]
    rows += [(9, near(texts[5])), (None, near(texts[6])), (None, texts[6]), (None, prose(80)), (3, texts[0]), (0, texts[0]), (None, None)]
    groups = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), small_key=small_key, block=block)
    keys = spark.createDataFrame(rows, "id long, text string").selectExpr("id", "text", "xxhash64(text) as text_key").distinct()
    found = groups.distinct().join(keys, (keys.id.eqNullSafe(groups.doc_id)) & (keys.text_key == groups.text_key)).collect()
    assert groups.count() == len(rows)
    got = {(r.doc_id, r.text): (r.component_id, r.kept) for r in found}
    assert got == {row: (row[0], True) for row in rows} | {
        (9, near(texts[5])): (1, False), (None, near(texts[6])): (2, False), (None, texts[6]): (2, False), (3, texts[0]): (0, False)}


def test_joining_links_tie_all_sets_that_are_similar_enough():
    made = np.random.default_rng(1)
    sets = [np.unique(made.integers(0, 40, 30).astype(np.uint64)) for _ in range(60)]
    similar = lambda a, b: 100 * len(np.intersect1d(a, b)) >= 60 * len(np.union1d(a, b))
    nodes = np.arange(60)

    def groups(links) -> list[int]:
        group = nodes.copy()
        for a, b in links:
            group[group == max(group[a], group[b])] = min(group[a], group[b])
        return group.tolist()

    links = near_duplicates.joining_links(np.tile(nodes, 2), np.tile(nodes, 2), np.repeat([True, False], 60), sets * 2, 60)
    assert groups(links) == groups([(a, b) for a, b in itertools.combinations(range(60), 2) if similar(sets[a], sets[b])])
    assert all(similar(sets[a], sets[b]) for a, b in links) and len(links) < 60


def test_large_group_of_borderline_copies_matches_all_pairs(spark):
    """Most pairs lie just below the limit; only the first three copies link the others."""
    made, texts = random.Random(5), []
    for i in range(2000):
        copy = [f"w{k}" for k in range(300)]
        for k in made.sample(range(300), 1 if i < 3 else made.choice((5, 6))):
            copy[k] = f"x{made.random()}"
        texts.append(" ".join(copy))
    sets = [near_duplicates.shingles(t) for t in texts]
    _, places, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    columns, shared = np.cumsum(uses > 1) - 1, np.zeros((len(sets), (uses > 1).sum()), np.float32)
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = uses[places] > 1
    shared[owners[common], columns[places[common]]] = 1
    both, sizes = shared @ shared.T, np.array([len(s) for s in sets])
    linked = 100 * both >= 75 * (sizes[:, None] + sizes - both)
    group, before = np.arange(len(sets)), None
    while before is None or (group != before).any():
        before, group = group, np.array([group[row].min() for row in linked])
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == dict(enumerate(group.tolist()))


def test_lattice_sums_all_segmentations():
    pieces = {b"a", b"b", b"ab", b"ba", b"aba"}
    lattice = lm_scoring.Lattice(pieces, {b"a": 3, b"ab": 1}, {b"b": 2, b"aba": 4})

    def total(word: bytes) -> float:
        ends = math.exp(lattice.last[word]) if word in pieces else 0.0
        return ends + sum(math.exp(lattice.inner[word[:i]]) * total(word[i:]) for i in range(1, len(word)) if word[:i] in pieces)

    for word in (b"a", b"ab", b"abab", b"abaab", b"bbaba", b"a"):
        assert math.isclose(math.exp(lattice.log_probability(word)), total(word))


def test_text_scores(docs, empty):
    from pyspark.sql import functions as F

    held_out = F.col("doc_id") % 5 == 1
    found = lm_scoring.score_texts(docs, held_out, tokenizer_file("word_bpe_49k.json"), common_words=20).toPandas()
    assert len(found) == docs.count() and np.isfinite(found["score"]).all() and (found["score"] < 0).all()
    train = found[~found["held_out"]]
    assert train["n_tokens"].sum() == found["train_tokens"].iloc[0] and (train["n_known"] == train["n_tokens"]).all()
    assert lm_scoring.score_texts(empty, held_out, tokenizer_file("word_bpe_49k.json")).count() == 0


def test_toxic_passages(spark, empty):
    texts = [(i, prose(100) + (" zorgface, " * 3 if i % 4 == 0 else "")) for i in range(200)] + [(500, None), (501, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(150)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    found = toxicity.toxic_documents(docs, labels).collect()
    assert {r["doc_id"] for r in found if r["score"] >= 0.5} == {i for i in range(200) if i % 4 == 0}
    assert toxicity.toxic_documents(docs, labels.limit(0)).where("score >= 0.5").count() == 0
    assert toxicity.toxic_documents(empty, labels).count() == 0


def test_toxic_words_of_few_documents_are_learnt(spark):
    """Only 6 of the labelled documents hold the rarer toxic word; both words are made up for the test."""
    made = random.Random(3)
    texts = []
    for i in range(420):
        words = [made.choice(WORDS) + made.choice(WORDS) for _ in range(80)]
        texts.append((i, " ".join(words + (["zorgface"] * 3 if i < 60 else ["mirkvolt"] * 3 if i < 66 or i >= 410 else []))))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 66)) for i in range(400)], "doc_id long, toxic int")
    found = toxicity.toxic_documents(docs, labels).where("score >= 0.5").collect()
    assert {r["doc_id"] for r in found} == {*range(66), *range(410, 420)}


def test_segments_are_the_maximal_ones():
    for _ in range(200):
        places = sorted(rng.sample(range(30), 8))
        hits, other = [(p, rng.choice([1.0, 2.5, 4.0])) for p in places], -0.7
        line = [dict(hits).get(i, other) for i in range(30)]
        best = max(sum(line[a:b]) for a in range(30) for b in range(a + 1, 31))
        assert math.isclose(max(s for s, _, _ in toxicity.maximal_segments(hits, other)), best)


def test_benchmark_matches(spark, docs, empty):
    items = [(i, f"{prose(20)}. {prose(8)}.") for i in range(30)] + [(90, None), (91, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    leak = spark.createDataFrame([(70, f"{prose(90)} {items[4][1].upper()} {prose(50)}", "en", "s", 0, "x")], SCHEMA)
    found = benchmark_matches(docs.union(leak), benchmark).collect()
    assert [(r["doc_id"], r["item_id"]) for r in found] == [(70, 4)]
    parted = benchmark_matches(leak, benchmark, items_per_pass=7).collect()
    assert [(r["doc_id"], r["item_id"]) for r in parted] == [(70, 4)]
    assert benchmark_matches(empty, benchmark).count() == benchmark_matches(docs, benchmark.limit(0)).count() == 0


def test_pruned_search_finds_what_full_scoring_finds():
    index = BlockMaxIndex([(i, prose(12)) for i in range(50)], blocks=7)
    for _ in range(30):
        terms = {index.terms[w] for w in plain_words(prose(60)) if w in index.terms}
        for least in (0.2, 0.5):
            full = {i for b in index.postings for i in range(50)
                    if sum(s for t in terms for at, s in index.postings[b].get(t, ()) if at == i) >= least + 1e-9}
            assert full <= {i for b in index.postings for i, _ in index.above(terms, b, least)}
    assert overlap([], [b"a"]) == 0.0


def test_token_tree_under_edits():
    count = token_counts.token_counter(tokenizer_file("byte_bpe_50k.tiktoken"))
    for _ in range(60):
        text = prose(rng.randint(0, 80))
        tree = token_counts.TokenTree(text, count, segment=rng.choice([8, 64, 512]))
        for _ in range(5):
            a = rng.randint(0, len(text))
            b = min(len(text), a + rng.choice([0, 1, 40]))
            new = rng.choice(["", " ", "  x", "a b\n", "'s ", "é 12"])
            tree.edit(a, b, new)
            text = text[:a] + new + text[b:]
            assert (tree.text(), tree.n_tokens) == (text, count(text))


def test_url_verdicts(spark):
    rules = (url_filter.UrlRule("org/", "allow"), url_filter.UrlRule("example.org/es/", "block"))
    urls = ["http://A.Example.org/es/1", "https://example.org/ES/", "http://example.org", "no scheme", None, "x://u@h.com?q=1#f", "http://notorg/es/"]
    urls += [f"http://h{i}.example.org/{'es' if i % 2 else 'en'}/{i}" for i in range(60)]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r["page_id"]: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert [(found[i]["host"], found[i]["path"], found[i]["rule"]) for i in range(7)] == [
        ("a.example.org", "/es/1", "example.org/es/"), ("example.org", "/ES/", "org/"), ("example.org", "", None),
        ("", "", None), ("", "", None), ("u@h.com", "", None), ("notorg", "/es/", None)]
    assert {r["verdict"] for r in found.values()} <= {"allow", "block"} and len(found) == len(urls)
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_pipeline_stages(spark, docs, empty, tmp_path):
    import corpus_pipeline

    spark.createDataFrame([(1, prose(20))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for table in (docs, empty):
        now = table
        for _, stage in corpus_pipeline.STAGES[:-1]:
            now = stage(spark, now, str(tmp_path))
            assert now.columns == table.columns
        packed = corpus_pipeline.STAGES[-1][1](spark, now, str(tmp_path))
        kept = {r["doc_id"] for r in packed.collect()}
        assert kept == ({0, 8, 10, None} if table is docs else set())
