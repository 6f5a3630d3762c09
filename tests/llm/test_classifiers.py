"""Text statistics against plain loops, and classifiers on held-out rows."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from dormancy.llm import kernel_quality, quality_rules, toxicity
from dormancy.llm.text_arrays import text_blocks

# Invented words; the texts made of them only stand in for prose.
WORDS = [a + b for a in ("ta", "mo", "ri", "sel", "vu", "ka") for b in ("n", "lor", "ding", "e", "st")]
COLUMNS = "doc_id long, text string, quality string, label int, source string"


def _plain_statistics(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {
        i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)
    }
    seen, copies = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            copies += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(repeated)


def test_statistics_equal_plain_counts():
    draw = random.Random(1)
    texts = ["", " \n\t", "é a\xa0b\x85c", "a b c a b c", "x\nx\n x\n\nx", "#*$ <|>\r\n&%", None, "\n\n a b\n a b"]
    texts += ["".join(draw.choices("ab \n#é\t", k=draw.randrange(80))) for _ in range(400)]
    found = []
    for _, block in text_blocks(pa.array(texts, pa.string())):
        counts = quality_rules.text_statistics(block)
        found += zip(*(counts[name].tolist() for name in quality_rules.STATISTICS), strict=True)
    assert found == [_plain_statistics(t or "") for t in texts]


def _documents(n: int, seed: int):
    """Good texts are lower-case words, bad ones shout; one in three insults a group."""
    draw = random.Random(seed)
    rows, labels = [], []
    for i in range(n):
        words = draw.choices(WORDS, k=draw.randrange(60, 120))
        insult, group = i % 2, i % 3 == 0
        if insult:
            words[5] = "blorfing"
        if group:
            words[9] = "martians"
        good = i % 5 != 4
        text = " ".join(words) if good else " ".join(f"{w.upper()}!!" for w in words)
        rows.append((i, text, "x", 7, "s"))
        labels.append((i, int(good), int(insult and group)))
    rows += [(n, None, None, None, None), (n + 1, "", None, None, None), (0, rows[0][1], "x", 7, "s"), (n + 2, "tan " * 90000, "", 0, "")]
    return rows, labels


@pytest.fixture(scope="module")
def tables(spark):
    rows, labels = _documents(900, 2)
    return (
        spark.createDataFrame(rows, COLUMNS).repartition(3),
        spark.createDataFrame([*labels, (None, 1, 1), (3, None, None)], "doc_id long, quality int, toxic int"),
        {i: (q, t) for i, q, t in labels},
    )


def test_quality_rules(tables):
    documents, labels, truth = tables
    rows = quality_rules.apply_quality_rules(documents, quality_rules.train_gram_classifier(documents, labels)).collect()
    assert len(rows) == documents.count()
    assert sum(r.kept == bool(truth[r.doc_id][0]) for r in rows if r.doc_id in truth) >= 0.98 * len(truth)
    assert all(r.base_failed and not r.kept for r in rows if r.doc_id >= 900)


@pytest.mark.parametrize("which", ["quality", "toxic"])
def test_held_out_accuracy(tables, which):
    documents, labels, truth = tables
    if which == "quality":
        rows = kernel_quality.classify_quality(documents, labels).collect()
    else:
        rows = toxicity.classify_toxicity(documents, toxicity.train_toxicity_model(documents, labels)).collect()
    assert len(rows) == documents.count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    unseen = [r for r in rows if r.held_out and r.doc_id in truth]
    right = sum(r.predicted == truth[r.doc_id][which == "toxic"] for r in unseen)
    assert len(unseen) > 100 and right >= 0.95 * len(unseen)


def test_no_rows_and_no_labels(tables):
    documents, labels, _ = tables
    none, unlabelled = documents.limit(0), labels.limit(0)
    assert kernel_quality.classify_quality(none, labels).count() == 0
    assert {r.score for r in kernel_quality.classify_quality(documents, unlabelled).collect()} == {0.5}
    model = toxicity.train_toxicity_model(documents, unlabelled)
    assert toxicity.classify_toxicity(none, model).count() == 0
    assert toxicity.drop_toxic_documents(documents, model).count() == documents.count()
    rules = quality_rules.train_gram_classifier(documents, unlabelled)
    assert quality_rules.apply_quality_rules(none, rules).count() == 0


def test_pairs_of_harmless_terms_can_be_toxic(spark):
    draw = random.Random(8)
    rows, labels = [], []
    for i in range(1600):
        first, second = draw.randrange(2), draw.randrange(2)
        words = [*draw.choices(WORDS, k=20), ("blorf", "quend")[first], ("martians", "venusians")[second]]
        rows.append((i, " ".join(words)))
        labels.append((i, int(first == second)))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.train_toxicity_model(documents, spark.createDataFrame(labels, "doc_id long, toxic int"))
    unseen = [r for r in toxicity.classify_toxicity(documents, model).collect() if r.held_out]
    assert sum(r.predicted == labels[r.doc_id][1] for r in unseen) >= 0.9 * len(unseen)
