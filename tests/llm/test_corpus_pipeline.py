"""The whole corpus pipeline on a small table with odd rows. All texts are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, source string, lang string, text string, n_chars long, row long"


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory, data_root):
    """What each stage was given and what it returned, by name of the stage."""
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(900)]

    def text(n: int) -> str:
        return " ".join(rng.choices(vocabulary, k=n))

    passage = text(60)
    texts: list[str | None] = [text(rng.randint(80, 160)) for _ in range(60)]
    texts += [texts[0], texts[0], texts[1] + " end", None, "", " \n", "too short", "again and again " * 90, text(6000)]
    texts += [f"{text(70)} {passage} {text(70)}" for _ in range(6)]
    rows = [(i, (None, "web", "books")[i % 3], "en", t, None if t is None else len(t), 1) for i, t in enumerate(texts)]
    rows += [rows[5], (None, "web", None, text(90), None, None), (900, "lonely", "en", text(100), 1, 1)]
    folder = tmp_path_factory.mktemp("tables")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(f"{data_root}/sf0.001/labels.parquet").write.parquet(f"{folder}/labels.parquet")
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, str(folder)).write.parquet(path)
        after = spark.read.parquet(path)
        out[name] = (docs, after)
        docs = after
    return out


def test_all_stages_but_the_last_keep_the_columns(stages):
    for before, after in list(stages.values())[:-1]:
        assert after.columns == before.columns


def test_rejected_documents_go(stages):
    left = [r["text"] for r in stages["quality rules"][1].collect()]
    assert all(t is not None and len(t.split()) >= 50 and not t.startswith("again") for t in left)


def test_one_document_of_each_group_stays(stages):
    before, after = ([r["doc_id"] for r in t.collect()] for t in stages["near duplicates"])
    copies = [{0, 60, 61}, {1, 62}, {5}]
    for group in copies:
        if there := group & set(before):
            assert [i for i in after if i in group] == [min(there)]
    assert Counter(i for i in before if not any(i in g for g in copies)) == Counter(i for i in after if not any(i in g for g in copies))


def test_a_shared_passage_stays_once(stages):
    before, after = ([r["text"] for r in t.collect()] for t in stages["repeated passages"])
    runs = Counter(tuple(w[i : i + 13]) for w in (t.split() for t in before) for i in range(len(w) - 12))
    assert max(runs.values()) > 1
    left = Counter(tuple(w[i : i + 13]) for w in (t.split() for t in after) for i in range(len(w) - 12))
    assert max(left.values()) == 1


def test_mix_takes_no_document_over_three_times(stages):
    before, after = (Counter(r["doc_id"] for r in t.collect()) for t in stages["source mix"])
    assert after and set(after) <= set(before) and max(after.values()) <= 3


def test_an_empty_table_passes_all_stages(spark, tmp_path, data_root):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{data_root}/sf0.001/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
