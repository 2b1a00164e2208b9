"""Common lines, periodic runs and collocations against brute force.

All texts are made up for the tests.
"""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from reviewscope.llm import collocations as phrases
from reviewscope.llm.collocations import collocations
from reviewscope.llm.common_lines import without_common_lines
from reviewscope.llm.hashing import slices
from reviewscope.llm.periodic_runs import find_runs, periodic_runs

UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def _lines_left(rows, least):
    keys = [[line.strip(" \t\n\v\f\r").translate(UPPER) for line in (text or "").split("\n")] for _, text in rows]
    number = Counter(key for own in keys for key in set(own))
    left = []
    for (doc_id, text), own in zip(rows, keys, strict=True):
        kept = [line for line, key in zip((text or "").split("\n"), own, strict=True) if not key or number[key] < least]
        left.append((doc_id, len(own), len(own) - len(kept), "\n".join(kept)))
    return sorted(left, key=str)


def test_common_lines_match_brute_force(spark):
    rng = random.Random(0)
    lines = ["Licence MIT", " licence mit\r", "LICENCE MIT\t", "", "  ", "É", "é", "a", *(f"line {i}" for i in range(30))]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randrange(12)))) for i in range(60)]
    rows += [(1, "twice\na"), (1, "twice\na"), (None, None), (None, "a\nb"), (70, "\n\n"), (71, "\n".join(["a", "own"] * 50_000))]
    table = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id long, text string, n_lines int, line string")
    for least in (1, 2, 10):
        assert sorted(map(tuple, without_common_lines(table, least).collect()), key=str) == _lines_left(rows, least)
    assert without_common_lines(table.limit(0)).count() == 0


def test_only_long_lines_are_dropped(spark):
    table = spark.createDataFrame([(i, f"ab\nabc\n{i}") for i in range(3)], "doc_id long, text string")
    assert {r.kept for r in without_common_lines(table, 3, least_length=3).collect()} == {"ab\n0", "ab\n1", "ab\n2"}


def _runs(words, least_length=6, repeats=4):
    found = []
    for q in range(1, len(words) // repeats + 1):
        start = 0
        while start < len(words) - q:
            end = start
            while end < len(words) - q and words[end] == words[end + q]:
                end += 1
            length = end + q - start
            shorter = any(all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, q))
            if end > start and length >= max(least_length, repeats * q) and not shorter:
                found.append((start, length, q))
            start = end + 1
    return sorted(found)


@pytest.mark.parametrize(("least_length", "repeats"), [(6, 4), (5, 3), (20, 3), (6, 7)])
def test_runs_match_brute_force(least_length, repeats):
    rng = random.Random(1)
    texts = []
    for _ in range(400):
        words, letters = [], "abcdefghijklmnopqrstuvwxyzABCDEFGH"[:rng.choice([1, 2, 3, 30])]
        while len(words) < rng.randrange(1, 120):
            q = rng.randrange(1, 25)
            words += (words[-q:] * 12)[:rng.randrange(1, 12 * q)] if words and rng.random() < 0.5 else [rng.choice(letters)]
        texts.append(" ".join(words[:300]))
    got = [runs for part in slices(pa.array(texts)) for runs in find_runs(part, least_length, repeats)]
    assert got == [_runs(text.split(), least_length, repeats) for text in texts]
    assert sum(map(len, got)) > 300


def test_runs_leave_one_period(spark):
    long = " ".join(f"w{i % 700}" for i in range(200_000))
    rows = [(1, "so  it\twent on and on and on and on and on until"), (1, "a A " * 4), (2, None), (None, ""), (3, " \n "), (4, long), (4, long)]
    table = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, runs int")
    got = Counter((r.doc_id, tuple(map(tuple, r.runs)), r.collapsed) for r in periodic_runs(table).collect())
    once = " ".join(f"w{i}" for i in range(700))
    assert got == Counter([(1, ((3, 9, 2),), "so it went on and until"), (1, ((0, 8, 2),), "a A"), (2, (), ""), (None, (), ""), (3, (), ""),
                           *[(4, ((0, 200_000, 700),), once)] * 2])
    assert periodic_runs(table.limit(0)).count() == 0


def _phrases(rows, longest, least, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(UPPER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inner = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) and a >= count[p[i:j]]}
        ranked = []
        for p, a in frequent.items():
            if p not in inner:
                score, cut = min((1000 * a * total[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), count[p[:cut]], count[p[cut:]]))
        out += [(lang, rank, p.decode(), -a, left, right, total[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("longest", [2, 5])
def test_collocations_match_brute_force(spark, longest):
    rng = random.Random(2)
    words = ["New", "york", "the", "of", "é", "É", "\U0001F600", *"abcdefghij"]
    texts = [rng.choice([" ", "  ", "\t", ". ", "\n"]).join(rng.choices(words, k=rng.randrange(40))) for _ in range(300)]
    texts += ["in New York  city, " * 30, " ".join(rng.choices(words, k=30_000)), "a " * 5000, None, "", " ., "]
    rows = [(rng.choice(["language_one", "language_two", None, "und"]), text) for text in texts]
    table = spark.createDataFrame([(*row, 0, 0) for row in rows + rows[:50]], "lang string, text string, n int, phrase int")
    for least, top in ((5, 2000), (20, 7)):
        got = sorted(map(tuple, collocations(table, longest, least, top).collect()))
        assert got and got == _phrases(rows + rows[:50], longest, least, top)
    assert collocations(table.limit(0)).count() == 0


def test_chunks_of_a_language_are_stored_together(spark):
    # made-up texts for the test
    texts = [("en", f"one {i} two, three four") for i in range(500)] + [(None, "five six"), ("de", None)]
    chunks = phrases.parse(spark.createDataFrame(texts, "lang string, text string"), 5).coalesce(1)
    rows = phrases._packed(chunks).select("lang", "words").orderBy("lang").collect()
    assert [tuple(row) for row in rows] == [("en", 2500), ("und", 2)]
