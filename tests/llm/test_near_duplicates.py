"""Near-duplicate groups against all pairs compared one by one."""

import random
import re

import pytest

from quarry.llm.components import component_labels
from quarry.llm.near_duplicates import near_duplicate_groups


def expected_groups(rows):
    """Shingle count and smallest linked id per row, from every pair."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for g, (i, _) in zip(group, rows, strict=True):
        least[g] = min(least.get(g, i), i)
    return sorted((i, len(s), least[g]) for (i, _), s, g in zip(rows, sets, group, strict=True))


def found_groups(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    return sorted(tuple(r) for r in near_duplicate_groups(docs, **options).collect())


def edited_copies(seed, copies):
    """Made-up texts and copies of them with a varying share of replaced words."""
    draw = random.Random(seed)
    rows = []
    for _ in range(12):
        base = [draw.choice("abcdefghij") + str(draw.randrange(60)) for _ in range(draw.randrange(3, 150))]
        for _ in range(copies):
            share = draw.choice([0, 0.01, 0.03, 0.06, 0.2])
            rows.append((len(rows) * 7 % 1009, " ".join("X" if draw.random() < share else w for w in base)))
    return rows


def test_groups_equal_all_pairs(spark):
    rows = edited_copies(1, 12)
    rows += [(2001, None), (2002, ""), (2003, " \n\t"), (2004, "Two Words"), (2005, "two words"), (2006, "two  words"),
             (2007, "é" * 5000), (2008, "word " * 3000), (2009, "WORD word word word word word")]
    assert found_groups(spark, rows) == expected_groups(rows)


def test_large_groups_are_cut_into_tiles(spark, monkeypatch):
    monkeypatch.setattr("quarry.llm.near_duplicates.BLOCK", 5)
    rows = edited_copies(2, 25)
    assert found_groups(spark, rows) == expected_groups(rows)


def test_repeated_and_null_ids(spark):
    text = "one two three four five six seven"
    rows = [(5, text), (5, text), (3, text + " eight"), (5, "something else"), (None, text), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(map(tuple, near_duplicate_groups(docs).collect()), key=str)
    assert found == sorted([(5, 3, 3), (5, 3, 3), (3, 4, 3), (5, 1, 5), (None, 3, 3), (None, 0, None)], key=str)


def test_empty_table(spark):
    assert found_groups(spark, []) == []


@pytest.mark.parametrize("length", [2, 50])
def test_components_of_chains(spark, length):
    links = spark.createDataFrame([(i, i + 1) for i in range(length)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    labels = {r.node: r.label for r in component_labels(links).collect()}
    assert labels == {**dict.fromkeys(range(length + 1), 0), 100: 100, 101: 100}
