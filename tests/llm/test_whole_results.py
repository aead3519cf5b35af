"""Whole results of corpus operators, recomputed in plain Python from their definitions.

All texts are made up for the tests; null, empty, very long, repeated and oddly encoded ones are among them.
"""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from padron.llm import lm_scoring, packing, quality, token_counts, url_filter
from padron.llm.tokenizing import TextEncoder, tokenizer_file

WORDS = ["ba", "keto", "lum", "Dorim", "sa", "ventu", "pri", "oxa", "#mel", "tundra", "quill|", "fen", "é", "日本"]
TOKENIZER = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    made = random.Random(11)
    prose = lambda n: made.choice(" \n").join(made.choice(WORDS) + made.choice(WORDS) for _ in range(n))
    return [None, "", " \n", "one", "x" * 150 + " ba", prose(2500), *(prose(made.randint(1, 90)) for _ in range(40)), "one"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The further columns have names that results also use."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, score string, n_tokens int")


def test_pieces_of_every_document(docs, texts):
    encoder, wanted = TextEncoder(tokenizer_file(TOKENIZER)).tokenizer, []
    for i, text in enumerate(texts):
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 300)):
            part = ids[start : start + 300]
            wanted.append((i, piece, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes())))
    found = packing.pack_documents(docs, tokenizer_file(TOKENIZER), capacity=packing.Capacity(300, 300, 90_000))
    assert sorted(map(tuple, found.select("doc_id", "piece", "start", "length", "ids_crc32").collect())) == wanted


@pytest.mark.parametrize("by", ["norm", "dot"])
def test_each_piece_goes_to_the_best_sequence_with_room(by):
    made = random.Random(2)
    limit = packing.Capacity(100, 5, 4000)
    full, weights = np.array([100, 5, 4000]), np.array(limit.weights)
    lengths = np.array(sorted((made.randint(1, 60) for _ in range(600)), reverse=True))
    chosen, _ = packing.best_fit(lengths, limit, by)
    free: dict[int, np.ndarray] = {}
    for length, at in zip(lengths, chosen):
        need = np.array([length, 1, length**2]) / full
        worth = {s: -(weights * (room - need) ** 2).sum() if by == "norm" else (weights * room * need).sum()
                 for s, room in free.items() if (room >= need - 1e-12).all()}
        assert worth[at] >= max(worth.values()) - 1e-9 if worth else at not in free
        free[at] = free.get(at, np.ones(3)) - need


def test_text_counts_follow_their_definitions(texts):
    made = random.Random(4)
    small = ["".join(made.choice(["a", "b", "c#", " ", "\n", "\t", "é"]) + made.choice(["", " "]) for _ in range(60)) for _ in range(200)]
    for text in [*texts, *small]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        uses = Counter(windows)
        repeated = {i + k for i, window in enumerate(windows) if uses[window] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert quality.text_counts(text) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_text_scores_from_all_segmentations(docs, texts):
    """Pieces, word counts and scores are all worked out again, word by word."""
    held_out = lambda i: i % 5 == 1
    vocabulary = lm_scoring.PieceVocabulary(tokenizer_file(TOKENIZER))
    tokens = [[w.encode() for w in re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))] + [b"\n"] for t in texts]
    counts = Counter(w for i, own in enumerate(tokens) if not held_out(i) for w in own)
    total, distinct = sum(counts.values()), len(counts)
    pieces = Counter(vocabulary.pieces[i] for w in counts if w != b"\n"
                     for i in vocabulary.encoder.tokenizer.encode(w.decode(), add_special_tokens=False).ids if i in vocabulary.pieces)
    mass = sum(pieces.values()) + 0.2 * len(vocabulary.distinct)

    def log_lattice(word: bytes) -> float:
        paths = [0.0]
        for end in range(1, len(word) + 1):
            cuts = [paths[start] + math.log((pieces[word[start:end], end == len(word)] + 0.1) / mass)
                    for start in range(end) if word[start:end] in vocabulary.distinct]
            paths.append(float(np.logaddexp.reduce(cuts)))
        return paths[-1]

    def log_score(word: bytes) -> float:
        parts = log_lattice(word) + math.log(distinct + 1)
        own = math.log(counts[word]) if counts[word] else -math.inf
        return float(np.logaddexp(own, parts) - math.log(total + distinct + 1)) / math.log(10)

    score = {w: log_score(w) for own in tokens for w in own}
    rows = lm_scoring.score_texts(docs, F.col("doc_id") % 5 == 1, tokenizer_file(TOKENIZER), common_words=30).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for i, (row, own) in enumerate(zip(rows, tokens)):
        assert (row.doc_id, row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
            i, held_out(i), len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(row.base_score, sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own), rel_tol=1e-9)
        assert math.isclose(row.score, sum(score[w] for w in own), rel_tol=1e-9)


def test_counts_under_edits_of_a_table(spark, texts):
    path, made = tokenizer_file("byte_bpe_50k.tiktoken"), random.Random(8)
    count, rows, wanted = token_counts.token_counter(path), [], []
    for i, text in enumerate([*texts, "a b", "a b"]):
        edits = [(made.randint(0, 50), made.randint(50, 90), made.choice(["", " new", None])) for _ in range(i % 4)]
        after = text or ""
        for start, stop, new in edits:
            start = min(start, len(after))
            after = after[:start] + (new or "") + after[max(start, stop) :]
        rows.append((i if i % 7 else None, text, edits if i % 3 else edits or None, "x"))
        wanted.append((rows[-1][0] or -1, count(text or ""), count(after)))
    schema = "doc_id long, text string, edits array<struct<start: int, stop: int, text: string>>, n_tokens string"
    found = token_counts.edited_token_counts(spark.createDataFrame(rows, schema), path).collect()
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_tokens_edited) for r in found) == sorted(wanted)
    assert token_counts.edited_token_counts(spark.createDataFrame([], schema), path).count() == 0


def test_url_model_judges_hosts_without_a_rule(spark):
    """The rules label one host of each kind; addresses of the same two forms on other hosts are held out."""
    made, urls = random.Random(6), []
    for i in range(400):
        host = ("spam.net" if i % 2 else "news.net") if i < 300 else f"h{i}.site.io"
        digits = "".join(made.choice("0123456789") for _ in range(made.randint(12, 30)))
        words = "/".join(made.choice(["city", "sport", "people", "market"]) for _ in range(made.randint(1, 3)))
        urls.append((i, f"http://{host}/{digits}?a={digits}&b=1&c=2" if i % 2 else f"http://{host}/{words}"))
    rules = (url_filter.UrlRule("spam.net/", "block"), url_filter.UrlRule("news.net/", "allow"))
    found = url_filter.judge_urls(spark.createDataFrame(urls, "page_id long, url string"), rules).collect()
    right = {r.page_id: r.verdict == ("block" if r.page_id % 2 else "allow") for r in found}
    assert all(right[i] for i in range(300)) and sum(right[i] for i in range(300, 400)) >= 95
