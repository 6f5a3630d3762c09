"""Source targets against step-by-step sharing, and packed sequences put back."""

import os
import random
from collections import Counter

import numpy as np
import pytest

from dormancy.llm import packing, source_mixing

SCHEMA = "doc_id long, text string, source string, target string, length int, mix_note string"


def _shared_out(sizes: dict[str, int]) -> dict[str, float]:
    """Share all words by weight; cut sources at their limit until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: 1 + i % 3 for i, s in enumerate(order)}
    targets: dict[str, float] = {}
    while True:
        left = sum(sizes.values()) - sum(targets.values())
        free = [s for s in order if s not in targets]
        level = left / max(1, sum(weights[s] for s in free))
        over = [s for s in free if weights[s] * level > 3 * sizes[s]]
        if not over:
            return targets | {s: weights[s] * level for s in free}
        targets |= {s: 3.0 * sizes[s] for s in over}


def test_documents_without_an_id_are_drawn_by_their_text(spark):
    rows = [(None, f"text {i} of many words", "a", "clash") for i in range(300)] + [(i, "word " * 5, "b", "clash") for i in range(300)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, mix_source string")
    mixed = source_mixing.mix_sources(documents)
    assert {r.mix_source for r in mixed.collect()} == {"clash"}
    copies = [r.mix_copies for r in mixed.where("source = 'a'").collect()]
    # Source a has a third of the weight and half of the words.
    assert len(copies) == 300 and 170 <= sum(copies) <= 230
    assert source_mixing.emit_copies(mixed).columns == documents.columns


def test_mix_reaches_the_targets(spark):
    draw = random.Random(3)
    rows = [(i, "w " * draw.randrange(1, 40), draw.choice(["a", "b", "b", "b", "b", "é", None]), "t", 1, "n") for i in range(3000)]
    rows += [(3000, "only one", "z", "t", 1, "n"), (3001, None, "y", "t", 1, "n"), (3002, "", "y", "t", 1, "n"), (5, rows[5][1], rows[5][2], "t", 1, "n")]
    documents = spark.createDataFrame(rows, SCHEMA).repartition(4)
    mixed = source_mixing.mix_sources(documents)
    found = mixed.collect()
    sizes = Counter()
    for r in rows:
        sizes[r[2]] += len((r[1] or "").split())
    targets = _shared_out(dict(sizes))
    taken = Counter()
    for r in found:
        assert r.mix_target == pytest.approx(targets[r.source]) and r.mix_source_size == sizes[r.source]
        assert 0 <= r.mix_copies <= 3
        taken[r.source] += r.mix_copies * r.mix_size
    assert len(found) == len(rows)
    assert all(abs(taken[s] - t) <= max(40, 0.02 * t) for s, t in targets.items())
    again = {r.doc_id: r.mix_copies for r in source_mixing.mix_sources(documents.repartition(2)).collect()}
    assert again == {r.doc_id: r.mix_copies for r in found}
    assert source_mixing.mix_sources(documents.limit(0)).count() == 0


def test_copies_are_emitted(spark):
    mixed = spark.createDataFrame([(1, "a", 0), (2, "b", 1), (3, "c", 3)], "doc_id long, text string, mix_copies int")
    assert sorted(r.doc_id for r in source_mixing.emit_copies(mixed).collect()) == [2, 3, 3, 3]


@pytest.mark.parametrize("seed", range(6))
def test_plan_places_every_piece_tightly(seed):
    draw = random.Random(seed)
    lengths = [min(2048, max(1, int(draw.lognormvariate(5 + seed / 3, 1.2)))) for _ in range(20000)]
    histogram = dict(Counter(lengths))
    plan = packing.plan_packing(histogram)
    placed = Counter()
    for times, composition in plan:
        assert times > 0 and sum(composition) <= 2048
        for length in composition:
            placed[length] += times
    assert placed == histogram
    assert sum(times for times, _ in plan) <= 1.01 * sum(lengths) / 2048 + 1


def test_rounding_groups_are_equal():
    sizes = packing.rounded_sizes({x: 10 for x in range(1, 101)}, groups=10)
    assert all(sizes[x] >= x for x in sizes)
    assert set(Counter(sizes.values()).values()) == {10}


def test_packed_sequences_give_the_texts_back(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    draw = random.Random(8)
    texts = [None, "", "short", " " * 150_000, "\n" * 150_000, "don't  <|endoftext|>\n\n x", "日本 é" * 3000, *(" ".join(draw.choices(["alpha", "Beta,", "γ", "7"], k=draw.randrange(900))) for _ in range(80))]
    rows = [(i, t, None, "t", 1, "n") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, SCHEMA).repartition(3)
    packed = packing.pack_documents(documents, os.path.join(folder, packing.TOKENIZER_FILE)).collect()

    sequences: dict[int, list] = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048

    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        pieces = sorted((r for r in packed if r.doc_id == i), key=lambda r: r.piece)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert all(r.length == 2048 for r in pieces[1:])
    assert packing.pack_documents(documents.limit(0), os.path.join(folder, packing.TOKENIZER_FILE)).count() == 0
