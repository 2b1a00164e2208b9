"""Near duplicates, repeated passages and benchmark questions against brute force.

All texts are made up for the tests.
"""

import random
import re

import pytest

from reviewscope.llm import repeated_passages as passages
from reviewscope.llm.decontaminate import benchmark_leaks, without_leaks
from reviewscope.llm.near_duplicates import near_duplicate_groups, without_near_duplicates

SCHEMA = "doc_id long, text string, band string"


def _words(n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]


def _near_texts():
    base = _words(200, 1)
    texts = [" ".join(base)]
    for k in range(1, 30):  # from hardly to strongly changed copies
        copy = list(base)
        for place in random.Random(k).sample(range(200), k // 2):
            copy[place] = f"new{k}x{place}"
        texts.append(" ".join(copy).upper() if k % 5 == 0 else "\n".join(copy))
    return texts + [" ".join(base), None, "", " \t ", "one two", "ONE two", "one two three", " ".join(_words(20000, 2))]


def _components(texts, percent):
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set())
    part = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = max(part[i], part[j]), min(part[i], part[j])
                part = [new if p == old else p for p in part]
    return [(i, len(sets[i]), part[i], part[i] == i) for i in range(len(texts))]


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_match_brute_force(spark, percent):
    texts = _near_texts()
    rows = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], SCHEMA)
    assert sorted(map(tuple, near_duplicate_groups(rows, percent).collect())) == _components(texts, percent)


def test_one_document_of_each_group_stays(spark):
    rows = [(1, "a b c d e f", "x"), (1, "a b c d e f", "x"), (2, "a b c d e f", "y"), (3, "other words here", None), (None, "nobody has this", None)]
    kept = without_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "band"]
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "nobody has this"), (1, "a b c d e f"), (3, "other words here")]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_groups(empty).count() == 0
    assert passages.without_repeats(empty).count() == 0


def _cut(texts, length, keep_first):
    data = [(text or "").encode() for text in texts]
    places = {}
    for i, text in enumerate(data):
        for p in range(len(text) - length + 1):
            places.setdefault(text[p:p + length], []).append((i, p))
    gone = [bytearray(len(text)) for text in data]
    for found in places.values():
        for i, p in found[keep_first:] if len(found) > 1 else []:
            gone[i][p:p + length] = b"\1" * length
    return [(i, bytes(b for b, g in zip(text, gone[i]) if not g)) for i, text in enumerate(data)]


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("most_kinds", [0, 4000])
def test_repeated_passages_match_brute_force(spark, monkeypatch, keep_first, most_kinds):
    monkeypatch.setattr(passages, "MOST_KINDS", most_kinds)
    shared, short, other = (" ".join(_words(n, seed)) for n, seed in ((60, 5), (22, 6), (90, 7)))
    texts = [f"{' '.join(_words(30, 10 + k))} {shared[k * 7:]} {short} é{k} {other[:300 + 20 * k]}" for k in range(8)]
    texts += [other, other, None, "", "ab" * 400, "short"]
    rows = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], SCHEMA)
    got = sorted((r.doc_id, bytes(r.kept)) for r in passages.without_repeats(rows, 200, keep_first).collect())
    assert got == _cut(texts, 200, keep_first)


@pytest.mark.parametrize("keep_first", [False, True])
def test_repeated_passages_of_a_very_common_text(spark, keep_first):
    copies = 4 * int(spark.conf.get("spark.sql.shuffle.partitions")) + 10
    common = " ".join(_words(60, 8))
    texts = [common] * copies + [f"{common} and more", f"{' '.join(_words(40, 9))} {common}"]
    rows = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], SCHEMA)
    got = sorted((r.doc_id, bytes(r.kept)) for r in passages.without_repeats(rows, 200, keep_first).collect())
    assert got == _cut(texts, 200, keep_first)


QUESTION = "A train leaves the old station with 40 passengers. After 3 hours it has gone 120 km and passed 2 towns. How fast was it on the way?"


def test_leaks_with_other_values(spark):
    changed = QUESTION.replace("40", "75").replace("120", "300").replace("3 ", "5 ")
    docs = [(1, f"Before it. {QUESTION} And after it."), (2, changed), (3, " ".join(_words(50, 3))), (4, None), (5, ""), (6, QUESTION[:40])]
    documents = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, QUESTION), (8, "Too short"), (9, None)], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id, r.changed) for r in benchmark_leaks(documents, benchmark).collect()) == [(1, 7, False), (2, 7, True)]
    assert sorted(r.doc_id for r in without_leaks(documents, benchmark).collect()) == [3, 4, 5, 6]
    assert without_leaks(documents, benchmark.limit(0)).count() == 6


def _held(spark, questions, texts):
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    return sorted((r.doc_id, r.item_id, r.changed) for r in benchmark_leaks(documents, benchmark).collect())


def test_leaks_of_lists_and_short_questions(spark):
    questions = ["Sort 14, 3, 27, 9, 41, 8 ascending", "Who wrote Hamlet?", "Why?"]
    texts = [f"First. {questions[0]}. Next.", "Sort 1, 2, 3, 4, 5, 6 ascending", "Tell me: who wrote Hamlet? And why? Why?", "Who wrote it"]
    assert _held(spark, questions, texts) == [(0, 0, False), (2, 1, False), (2, 2, False)]


def test_leaks_among_variants(spark):
    question = "Tom buys 3 pens for 4 dollars and 5 books for 6 dollars"
    variant = "then {} buys {} pens for {} dollars and {} books for {} dollars".format
    first, second = variant("Ben", 7, 8, 9, 10), variant("Eve", 9, 7, 12, 8)
    other = variant("Ann", 20, 21, 22, 23)
    texts = [f"{first}; {second}", f"{first}; {other}; {other}; then {question}", "Tom buys pens and books for some dollars"]
    assert _held(spark, [question], texts) == [(0, 0, True), (1, 0, False)]


def test_leaks_with_names_that_open_sentences(spark):
    questions = ["Tom has 5 apples. Tom gives 2 apples to Ann. How many apples does Tom have?", "Tom sold 5 old books. Tom kept 2 of them. How many were there?"]
    other = [q.replace("Tom", "Ben").replace("Ann", "Eve").replace("5", "9").replace("2", "4") for q in questions]
    assert _held(spark, questions, other) == [(0, 0, True), (1, 1, True)]
