"""Corpus operators against brute force on small tables that hold odd rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadloom.llm import chat, mixing, near_copies, packing, passages, quality_rules, suffixes, text_parts, token_counts, url_rules, vector_search

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, part string, row int"


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Copies, near copies, shared passages, repetition, empty, null, long and one-word texts; columns with clashing names."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéß\u3000Z#", k=rng.randint(1, 7))) for _ in range(400)]
    texts: list[str | None] = [" ".join(rng.choices(vocabulary, k=rng.randint(20, 200))) for _ in range(40)]
    passage = " ".join(rng.choices(vocabulary, k=150))
    texts += [texts[0], texts[0], texts[1] + " end", texts[2].upper(), None, "", " \t\n", "one", "One", "two words", "a" * 1500, "ab " * 900]
    texts += [f"{texts[i]}\n{passage}\t{texts[i + 1]}" for i in range(3, 9)] + ["line x\nline x\n\n \nline x", " ".join(rng.choices(vocabulary, k=9000))]
    changed = texts[7].split()
    texts += [" ".join(changed[:i] + ["new"] + changed[i + 1 :]) for i in range(0, len(changed), 9)]
    return [(i * 7 % 1009, t, "en", None if i % 11 == 0 else f"s{i % 4 * (i % 2)}", None, "x", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture()
def many_parts(monkeypatch):
    """Deal even the small table into several parts."""
    deal = text_parts.in_parts
    for module in (passages, suffixes):
        monkeypatch.setattr(module, "in_parts", lambda docs, *_: deal(docs, 30_000))


def test_passages_of_earlier_documents_are_removed(docs, rows, many_parts):
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in passages.repeated_passages(docs).collect()}
    first: dict[tuple, int] = {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        words = words_of(text)
        kept = [True] * len(words)
        for i in range(len(words) - 12):
            if first.setdefault(tuple(words[i : i + 13]), doc_id) < doc_id:
                kept[i : i + 13] = [False] * 13
        left = [w for w, k in zip(words, kept, strict=True) if k]
        assert found[doc_id] == (len(words), len(words) - len(left), hashlib.sha256(" ".join(left).encode()).hexdigest())


@pytest.mark.parametrize("frequent", [2, 3, 16])
def test_repeated_strings_are_removed_everywhere(docs, rows, many_parts, frequent):
    found = {r["doc_id"]: tuple(r)[1:] for r in suffixes.without_repeated_strings(docs, frequent).collect()}
    data = {r[0]: (r[1] or "").encode() for r in rows}
    count = Counter(t[i : i + 400] for t in data.values() for i in range(len(t) - 399))
    for doc_id, text in data.items():
        removed = np.zeros(len(text), dtype=bool)
        for i in range(len(text) - 399):
            if count[text[i : i + 400]] > 1:
                removed[i : i + 400] = True
        left = np.frombuffer(text, dtype=np.uint8)[~removed].tobytes()
        spans = len(re.findall("x+", "".join("x" if r else "." for r in removed)))
        assert found[doc_id] == (len(text), int(removed.sum()), spans, hashlib.sha256(left).hexdigest())


def test_near_copies_share_a_component(docs, rows):
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_copies.group_near_copies(docs, k=2).collect()}
    sets = {}
    for doc_id, text, *_ in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words_of(text)]
        sets[doc_id] = {*zip(words, words[1:], strict=False)} or ({tuple(words)} if words else set())
    component = {d: d for d in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    component[a] = component[b] = min(component[a], component[b])
    assert found == {d: (len(s), component[d], component[d] == d) for d, s in sets.items()}


def test_one_row_of_each_group_stays_with_or_without_an_id(spark):
    texts = [" ".join(f"{c}{i}" for i in range(60)) for c in "abcd"]
    rows = [(5, texts[0]), (5, texts[0]), (None, texts[0] + " end"), (None, texts[1]), (None, texts[1]), (None, texts[1] + " end"), (None, texts[2]), (7, texts[3]), (7, texts[2] + " end"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = sorted((tuple(r) for r in near_copies.without_near_copies(docs).collect()), key=str)
    assert left == sorted([(5, texts[0]), (None, texts[1]), (7, texts[2] + " end"), (7, texts[3]), (None, None)], key=str)
    found = Counter((r["doc_id"], r["component_id"], r["kept"]) for r in near_copies.group_near_copies(docs).collect())
    assert found == {(5, 5, True): 1, (5, 5, False): 1, (None, 5, False): 1, (None, None, True): 2, (None, None, False): 2, (None, 7, False): 1, (7, 7, True): 2}


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert not passages.repeated_passages(docs).count() and not suffixes.without_repeated_strings(docs).count()
    assert not near_copies.group_near_copies(docs).count() and not mixing.mixed_documents(docs, [1, 2]).count()
    assert not quality_rules.judge_documents(docs, labels).count()
    assert not chat.chat_windows(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count()


def test_quality_measures_and_learned_rules(spark, docs, rows):
    rng = random.Random(1)
    clean = [(10_000 + i, " ".join(str(rng.random()) for _ in range(80))) for i in range(120)]
    shouted = [(20_000 + i, " ".join(f"{rng.random()}!!" for _ in range(80))) for i in range(120)]
    labels = spark.createDataFrame([(d, 1) for d, _ in clean[::2]] + [(d, 0) for d, _ in shouted[::2]] + [(None, 0), (5, None)], "doc_id long, quality int")
    both = docs.select("doc_id", "text").unionAll(spark.createDataFrame(clean + shouted, "doc_id long, text string"))
    found = {r["doc_id"]: r for r in quality_rules.judge_documents(both, labels).collect()}
    for doc_id, text, *_ in rows:
        words = words_of(text)
        seen = Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {i + j for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if words_of(x)]
        expected = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)
        assert tuple(found[doc_id][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected
        assert found[doc_id]["base_failed"] == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
    # Documents without a label are judged as those like them.
    assert all(found[d]["kept"] for d, _ in clean) and not any(found[d]["kept"] for d, _ in shouted)


def test_sources_reach_their_targets(docs):
    mixed = mixing.mix_sources(docs, [1, 2, 3])
    assert [tuple(r) for r in mixed.groupBy("doc.doc_id", "pass").count().where("count > 1").collect()] == []
    sources = mixed.groupBy("doc.source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target"), F.max("source_size").alias("size")).collect()
    total = sum(r["size"] for r in sources)
    assert abs(sum(r["target"] for r in sources) - total) < 1e-6 * total
    for r in sources:
        assert abs(r["taken"] - r["target"]) <= 0.001 * total and r["taken"] <= 3 * r["size"]
    # Below its limit, a source's target follows its weight: by code point, null last.
    weight = {s: [1, 2, 3][i % 3] for i, s in enumerate(sorted({r["source"] for r in sources} - {None}) + [None])}
    levels = {round(r["target"] / weight[r["source"]], 3) for r in sources if r["target"] < 3 * r["size"] - 1}
    assert len(levels) == 1
    assert mixing.mixed_documents(docs, [1, 2, 3]).columns == docs.columns


def test_small_sources_keep_their_share_beside_large_ones(spark):
    sizes = {"a": 1_000_000, "b": 900, "c": 40, None: 1500, "d": 0}
    docs = spark.createDataFrame([(i, s, n // 10) for j, (s, n) in enumerate(sizes.items()) for i in range(j * 10, j * 10 + 10)], "doc_id long, source string, size int")
    # A block of the schedule is far larger than the small sources.
    mixed = mixing.mix_sources(docs, [1, 2, 3], slots=64, size=F.col("size"))
    found = {r["source"]: r for r in mixed.groupBy("doc.source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target"), F.count_if(F.expr("taken > 0 AND slot IS NULL")).alias("lost")).collect()}
    for source, size in sizes.items():
        assert 0 <= found[source]["taken"] - found[source]["target"] < 1 and not found[source]["lost"]
        assert source == "a" or found[source]["taken"] == 3 * size


def test_sequences_hold_every_word_and_no_two_copies(docs):
    sized = docs.withColumn("size", mixing.word_count(F.col("text"))).withColumn("cluster", F.xxhash64("text"))
    pieces = packing.pack_documents(sized, capacity=300, with_text=True).collect()
    clusters = {r["doc_id"]: (r["cluster"], r["size"]) for r in sized.collect()}
    used, inside = Counter(), set()
    for p in pieces:
        used[p["sequence"]] += p["n_words"]
        assert len(words_of(p["text"])) == p["n_words"]
        assert (p["sequence"], clusters[p["doc_id"]][0]) not in inside
        inside.add((p["sequence"], clusters[p["doc_id"]][0]))
    assert max(used.values()) <= 300
    assert sum(used.values()) == sum(size for _, size in clusters.values())


def test_urls_follow_the_longest_rule(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/a", "block")], url_rules.RULES_SCHEMA)
    urls = {
        "http://a.Example.COM/en/x?y#z": ("a.example.com", "/en/x", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://example.com/en": ("example.com", "/en", "com/", "allow"),
        "http://notexample.com": ("notexample.com", "", None, "allow"),
        "https://x.net/es/ab/c": ("x.net", "/es/ab/c", "net/es/a", "block"),
        "https://x.net/es/b://q": ("x.net", "/es/b://q", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "rule") for u in [*urls, None]], "url string, verdict string")
    judged = [tuple(r) for r in url_rules.judge_urls(pages, rules).collect()]
    assert sorted(judged, key=str) == sorted([(u, *v) for u, v in [*urls.items(), (None, urls[None])]], key=str)


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in rng.normal(size=12)]) for i in range(900)] + [(900 + i, [0.5] * 12) for i in range(30)]
    odd = [(2000, None), (2001, [1.0, None]), (2002, [float("nan")] * 12), (2003, [float("inf")] * 12)]
    table = vector_search.integer_vectors(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>"))
    found = [tuple(r) for r in vector_search.top_k(table, table.where("vec_id % 50 = 0"), k=7).orderBy("query_id", "rank").collect()]
    whole = np.floor(1024 * np.array([v for _, v in vectors], dtype=np.float32).astype(float)).astype(int)
    expected = []
    for q in range(0, 930, 50):
        best = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:7]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert found == expected


def test_token_counts_equal_greedy_matching(docs, rows):
    pieces = [bytes([b]) for b in range(256)] + [b" a", b"ab", b" abc", b"bcd", b"bcde", b"cd", b"dea", b"aaaa", b"aaa"]
    known = {*pieces}

    def greedy(word: bytes) -> int:
        n, at = 0, 0
        while at < len(word):
            at += next(k for k in range(5, 0, -1) if word[at : at + k] in known)
            n += 1
        return n

    found = {r["doc_id"]: (r["n_words"], r["n_tokens"]) for r in token_counts.count_tokens(docs, pieces).collect()}
    assert found == {d: (len(words_of(t)), sum(greedy(b" " + w.encode()) for w in words_of(t))) for d, t, *_ in rows}
    assert token_counts.LongestMatch([b" a", b"b"]).count(b"xyz") == 1


def test_windows_read_back_as_the_conversation(spark):
    marker = r"\### Assistant: </turn> <\turn 1:user> ok<"
    turns = [(1, i, "system" if i == 0 else ("user", "assistant")[i % 2], f"{marker} {i} " + "w " * (i * 7 % 90)) for i in range(120)]
    turns += [(2, 0, "assistant", "long " * 900), (2, 1, None, None), (2, 1, "assistant", "x"), (2, 1, "assistant", "x"), (2, None, "user>", ""), (None, 3, "user", "é")]
    windows = chat.chat_windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), budget=400)
    assert all(len(words_of(r["text"])) <= 400 for r in windows.where("conv_id = 1").collect())
    assert windows.where("conv_id = 1 AND n_repeated > 1").count()
    found = {r["conv_id"]: tuple(r)[1:5] for r in chat.digest_windows(windows).collect()}
    for conv_id in (1, 2, None):
        said = sorted((-1 if t is None else t, r or "", x or "") for c, t, r, x in turns if c == conv_id)
        learned = "".join(x for _, r, x in said if r == "assistant")
        digests = (hashlib.sha256(s.encode()).hexdigest() for s in ("".join(f"{r}\n{x}\n" for _, r, x in said), learned))
        assert found[conv_id] == (len(said), next(digests), len(learned), next(digests))


def test_long_answers_are_learned_with_their_question(spark):
    # Made-up turns: answers and questions of very different lengths, some longer than a span or an eighth of the budget.
    rng = random.Random(2)
    sizes = [rng.choice([3, 20, 60, 150, 230, 390, 700]) for _ in range(300)]
    turns = [(1, 0, "system", "be kind")] + [(1, i, ("assistant", "user")[i % 2], f"t{i} " + "w " * n) for i, n in enumerate(sizes, 1)]
    windows = chat.chat_windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), budget=400)
    learned = []
    for row in windows.orderBy("span", "part").collect():
        shown = chat.parse(row["text"])
        numbers = [int(text.split()[0][1:]) for _, text in shown[1:]]
        assert shown[0] == ("system", "be kind") and numbers == [*range(numbers[0], numbers[0] + len(numbers))]
        own = numbers[max(row["n_repeated"] - 1, 0) :]
        learned += own
        used = sum(sizes[i - 1] + 1 + chat.MARKER_TOKENS for i in numbers) + 2 + chat.MARKER_TOKENS
        assert used <= 400 or len(numbers) == 1
        if own[0] > 1 and own[0] == numbers[0]:
            assert sizes[own[0] - 1] + sizes[own[0] - 2] + 2 + 3 * chat.MARKER_TOKENS + 2 > 400
    assert learned == [*range(1, 301)]
