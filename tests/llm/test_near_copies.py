"""Near copies where many texts are nearly similar. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from leadloom.llm import near_copies


@pytest.mark.parametrize("own_words", [22, 17])
def test_copies_are_found_among_texts_of_one_template(spark, own_words):
    """900 texts share most of their words; each of 90 has one copy that is just similar enough."""
    rng = random.Random(own_words)
    template = [f"t{i}" for i in range(120)]
    texts = [template + [f"o{i}x{j}" for j in range(own_words)] for i in range(900)]
    for i in range(90):
        changed = [f"c{i}x{j}" for j in range(13)]
        copy = texts[i][: len(template) + own_words - 13] + changed
        texts.append(copy)
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    rng.shuffle(rows)

    sets = [set(t) for t in texts]
    expected = {}
    for i in range(90):
        both = len(sets[i] & sets[900 + i])
        assert both / len(sets[i] | sets[900 + i]) >= 0.8 > len(sets[0] & sets[1]) / len(sets[0] | sets[1])
        expected[900 + i] = i
    found = near_copies.group_near_copies(spark.createDataFrame(rows, "doc_id long, text string"), k=1).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: expected.get(i, i) for i in range(len(texts))}
