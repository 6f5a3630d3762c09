"""Near duplicates and repeated lines against plain versions."""

import random

import numpy as np

from dormancy.llm import near_duplicates, site_lines
from dormancy.llm.components import connected_components

SCHEMA = "doc_id long, text string, source string, hub string, node long"


def _runs(text: str) -> dict[tuple[str, ...], int]:
    words = text.split()
    return {run: i for i, run in enumerate(zip(words, words[1:], words[2:], words[3:], words[4:], strict=False))}


def _alike(a: str, b: str) -> bool:
    """Whether shared runs, which have the same order in these texts, hold 80 % of all words."""
    x, y = _runs(a), _runs(b)
    shared = x.keys() & y.keys()
    covered = min(len({runs[run] + k for run in shared for k in range(5)}) for runs in (x, y))
    enough = len(shared) >= 0.4 * len(x.keys() | y.keys())
    return bool(shared) and enough and covered >= 0.8 * (len(a.split()) + len(b.split()) - covered)


def _plain_classes(rows) -> set[frozenset[int]]:
    root = {r[0]: r[0] for r in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(rows):
        for b in rows[:i]:
            x, y = a[1] or "", b[1] or ""
            if x.split() and (x.split() == y.split() or _alike(x, y)):
                p, q = sorted((find(a[0]), find(b[0])))
                root[q] = p
    groups: dict[int, set[int]] = {}
    for x in root:
        groups.setdefault(find(x), set()).add(x)
    return set(map(frozenset, groups.values()))


def test_classes_equal_pairwise_comparison(spark):
    draw = random.Random(4)
    texts = [None, "", " \n", "one two", "one  two", "one two three"]
    for _ in range(12):
        base = [f"w{draw.randrange(5000)}" for _ in range(draw.randrange(8, 300))]
        for _ in range(draw.choice([1, 3, 12])):
            copy = list(base)
            for _ in range(draw.randrange(0, 1 + len(base) // 40)):
                copy[draw.randrange(len(copy))] = f"n{draw.randrange(5000)}"
            texts.append(" ".join(copy))
            base = copy if draw.random() < 0.3 else base
    rows = [(i, t, None, "x", 1) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found: dict[int, set[int]] = {}
    for r in near_duplicates.near_duplicate_classes(documents).collect():
        found.setdefault(r.class_id, set()).add(r.doc_id)
    assert set(map(frozenset, found.values())) == _plain_classes(rows)
    assert all(min(group) == name for name, group in found.items())

    kept = near_duplicates.keep_one_of_each(documents.union(documents.where("doc_id in (3, 9)")))
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(found)
    assert near_duplicates.near_duplicate_classes(documents.limit(0)).count() == 0


def test_copies_with_changed_words_are_found(spark):
    """Three words in a hundred replaced at random; texts that share half are left alone."""
    draw = random.Random(9)
    rows = []
    for i in range(200):
        words = [f"w{draw.randrange(3000)}" for _ in range(draw.choice([100, 300]))]
        copy = [f"n{draw.randrange(3000)}" if draw.random() < 0.03 else word for word in words]
        half = words[: len(words) // 2] + [f"h{draw.randrange(3000)}" for _ in words[len(words) // 2 :]]
        rows += [(3 * i + k, " ".join(text), "s", "h", 1) for k, text in enumerate((words, copy, half))]
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sum(classes[3 * i + 1] == 3 * i for i in range(200)) >= 190
    assert all(classes[3 * i + 2] == 3 * i + 2 for i in range(200))


def test_repeated_ids_lose_only_copies(spark):
    text, other = (" ".join(f"{word}{i}" for i in range(30)) for word in "ab")
    rows = [(1, text), (2, text + " end"), (2, other), (2, other), (None, other), (None, "c d"), (None, "c d"), (3, None), (None, None), (None, "")]
    documents = spark.createDataFrame([(*row, "s", "h", 1) for row in rows], SCHEMA)
    kept = near_duplicates.keep_one_of_each(documents)
    assert kept.columns == documents.columns
    found = sorted(((r.doc_id, r.text) for r in kept.collect()), key=repr)
    assert found == sorted([(1, text), (2, other), (None, "c d"), (3, None), (None, None), (None, "")], key=repr)


def test_alignment_needs_the_same_order():
    runs = np.arange(100, dtype=np.uint64)
    assert len(near_duplicates.aligned_runs(runs, runs)[0]) == 100
    assert len(near_duplicates.aligned_runs(runs, np.delete(runs, slice(10, 20)))[0]) == 90
    swapped = np.concatenate([runs[:3], runs[5:8], runs[3:5], runs[8:]])
    assert near_duplicates.aligned_runs(runs, swapped)[0].tolist() == [0, 1, 2, *range(5, 100)]
    assert not near_duplicates.similar(runs, np.concatenate([runs[50:], runs[:50]]))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, x) for x in range(101, 140)] + [(7, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {x: 0 for x in range(1, 41)} | {x: 100 for x in range(101, 140)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_boilerplate_lines_go(spark):
    rows = [(i, f"Home | About\ntext {i}\n\n  Home | About ", "a", "h", 1) for i in range(40)]
    rows += [(40 + i, "rare\nown" if i < 2 else f"page {i}", None, "h", 1) for i in range(40)]
    rows += [(90, None, "a", "h", 1), (91, "", "a", "h", 1), (92, "Home | About", "a", "h", 1), (93, "Home | About", "b", "h", 1)]
    documents = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: r for r in site_lines.drop_boilerplate_lines(documents).collect()}
    assert len(found) == len(rows)
    assert (found[3].text, found[3].dropped_lines) == ("text 3\n", 2)
    assert found[40].text == "rare\nown" and found[93].text == "Home | About"
    assert found[90].text is None and found[91].text == "" and found[92].text == "Home | About"
    assert site_lines.drop_boilerplate_lines(documents.limit(0)).count() == 0


def test_copied_pages_are_no_boilerplate(spark):
    rows = [(i, f"first {i}\nsecond {i}", "a", "h", 1) for i in range(40)]
    rows += [(100 + i, "a copied page\nof two lines", "a", "h", 1) for i in range(20)]
    found = site_lines.drop_boilerplate_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.text for r in found} == {r[0]: r[1] for r in rows}
    assert not any(r.dropped_lines for r in found)


def test_lines_on_few_pages_of_a_large_site_go(spark):
    licence = "All of this may be copied by anyone."
    rows = [(i, f"text {i}\n{licence}" if i % 100 == 0 else f"text {i}\nmore {i}", "a", "h", 1) for i in range(1500)]
    body = "\n".join(f"line {k} of a page that has near copies" for k in range(9))
    rows += [(2000 + i, f"{body}\nchanged {i}", "a", "h", 1) for i in range(20)]
    found = {r.doc_id: r.text for r in site_lines.drop_boilerplate_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[300] == "text 300"
    assert all(found[r[0]] == r[1] for r in rows if r[0] % 100 or r[0] >= 2000)


def test_small_sites_lose_their_boilerplate_but_no_near_copies(spark):
    rows = [(i, f"Menu\npage {i}", "a", "h", 1) for i in range(9)]
    body = "\n".join(f"line {k} of a page that has a near copy" for k in range(9))
    rows += [(20 + i, f"{body}\nchanged {i}", "b", "h", 1) for i in range(2)]
    found = {r.doc_id: r.text for r in site_lines.drop_boilerplate_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: f"page {i}" for i in range(9)} | {r[0]: r[1] for r in rows[9:]}


def test_a_line_on_two_pages_stays_on_one(spark):
    rows = [(i, f"page {i}\n{'told twice' if i < 2 else f'more {i}'}", "a", "h", 1) for i in range(30)]
    found = {r.doc_id: r for r in site_lines.drop_boilerplate_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sorted(found[i].dropped_lines for i in range(2)) == [0, 1]
    assert all(found[i].text == rows[i][1] for i in range(30) if not found[i].dropped_lines)
    # An input column of the same name is replaced.
    again = site_lines.drop_boilerplate_lines(site_lines.drop_boilerplate_lines(spark.createDataFrame(rows, SCHEMA)))
    assert again.columns.count("dropped_lines") == 1


def test_lines_that_differ_in_digits_are_different(spark):
    rows = [(i, f"chapter {i}\nverse {i}", "a", "h", 1) for i in range(30)] + [(90 + i, f"own {i}x\n{' ' * i}same line", "b", "h", 1) for i in range(4)]
    found = {r.doc_id: r.text for r in site_lines.drop_boilerplate_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {r[0]: r[1] for r in rows[:30]} | {90 + i: f"own {i}x" for i in range(4)}
