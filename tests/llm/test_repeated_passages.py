"""Removal of repeated passages against a search for every run of words.  All texts are made up for the test."""

from __future__ import annotations

import random

import pytest

from padron.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, start long, removed string"


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    found = []
    runs = lambda words: [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
    texts = [(doc_id, (text or "").split()) for doc_id, text in rows]
    for doc_id, words in texts:
        covered = set()
        earlier = {run for other, them in texts if None not in (doc_id, other) and other < doc_id for run in runs(them)}
        for i, run in enumerate(runs(words)):
            if run in earlier:
                covered |= set(range(i, i + window))
        found.append((doc_id, len(words), len(covered), " ".join(w for i, w in enumerate(words) if i not in covered)))
    return sorted(found, key=str)


def answer(df) -> list[tuple]:
    return sorted([(r.doc_id, r.n_words, sum(s.stop - s.start for s in r.removed), r.kept_text) for r in df.collect()], key=str)


@pytest.mark.parametrize("seed", range(3))
def test_removes_the_words_of_all_repeated_runs(spark, seed):
    rng = random.Random(seed)
    words = lambda n: [rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(n)]
    shared = [words(rng.randint(12, 60)) for _ in range(4)]
    rows = []
    for doc_id in rng.sample(range(-50, 200), 60):
        parts = [rng.choice([words(rng.randint(0, 30)), rng.choice(shared), ["la"] * rng.randint(5, 40)]) for _ in range(5)]
        text = sum(parts, [])
        if text and rng.random() < 0.5:
            text[rng.randrange(len(text))] = "changed"
        rows.append((doc_id, rng.choice([" ", "\n", "  "]).join(text)))
    rows += [rows[0], (rows[1][0], " ".join(shared[0])), (None, " ".join(shared[1])), (900, None), (901, ""), (902, " \t\n"),
             (903, " ".join(shared[2])), (904, " ".join(shared[2])), (905, " ".join(words(30_000) + shared[3]))]
    docs = spark.createDataFrame([(*row, 7, "x") for row in rows], SCHEMA).repartition(5)
    assert answer(remove_repeated_passages(docs, window=12, gram=4)) == brute_force(rows, 12)


def test_an_empty_table_gives_no_rows(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_passage_of_most_documents_is_removed_from_all_but_the_first(spark):
    passage = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(i, f"own{i} {passage} end{i}") for i in range(3000)], "doc_id long, text string")
    found = {r.doc_id: r.kept_text for r in remove_repeated_passages(docs).collect()}
    assert found == {i: f"own{i} end{i}" if i else f"own0 {passage} end0" for i in range(3000)}
