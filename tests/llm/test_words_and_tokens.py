"""Spelling variants, token alignment and license notices against plain versions."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest

from dormancy.llm import byte_encoding, licenses, spelling_variants, token_alignment

DOCUMENTS = "doc_id long, text string, source string, row long, links long, words long, n long"


def _documents(spark, texts):
    """Documents with columns that the operators use as names of their own."""
    return spark.createDataFrame([(i, t, "s", 7, 7, 7, 7) for i, t in enumerate(texts)], DOCUMENTS)


def _plain_edit(a: str, b: str) -> bool:
    longer, shorter = (a, b) if len(a) >= len(b) else (b, a)
    if len(longer) == len(shorter):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def _plain_forms(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if _plain_edit(w, v)] for w in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best and counts[best] >= 2 * counts[word] else None
    rows = {}
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        rows[word] = (forms[word], root, counts[word], len(near[word]), counts.get(forms[word]))
    return rows


def _random_words(draw: random.Random, n: int, letters: str) -> dict[str, int]:
    words = {"".join(draw.choices(letters, k=draw.randint(5, 9))) for _ in range(n)}
    for word in list(words):
        at = draw.randrange(len(word))
        words |= {word[:at] + word[at + 1 :], word[:at] + draw.choice(letters) + word[at:]}
    return {w: draw.choice([3, 4, 6, 8, 16, 40]) for w in words if len(w) >= 5}


@pytest.mark.parametrize("letters, list_words", [("ab", 4096), ("ab", 4), ("aeéñöst", 4096)])
def test_variants_equal_pairwise_comparison(spark, monkeypatch, letters, list_words):
    monkeypatch.setattr(spelling_variants, "LIST_WORDS", list_words)
    monkeypatch.setattr(spelling_variants, "DICTIONARY_GRAMS", 30)
    counts = _random_words(random.Random(2), 60, letters)
    rows = [(w, 1) for w, n in counts.items() for _ in range(n)]
    rows += [(None, 1), ("", 1), ("abcd", 1), ("zzzzz", 1), ("zzzzz", 1), *[("x" * 5000, 1)] * 3]
    found = spelling_variants.spelling_variants(spark.createDataFrame(rows, "word string, n_near int")).collect()
    expected = _plain_forms(counts | {"x" * 5000: 3})
    assert len(found) == len(expected)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == expected


def test_one_edit_leaves_a_gram_that_is_looked_up():
    draw = random.Random(3)
    for _ in range(3000):
        word = "".join(draw.choices("abc", k=draw.randint(5, 8)))
        at = draw.randrange(len(word) + 1)
        other = word[:at] + draw.choice(["", "a", "c"]) + word[at + draw.randint(0, 1) :]
        if len(other) >= 5 and _plain_edit(word, other):
            frequent = {"".join(draw.choices("abc\x02\x03", k=draw.randint(2, 3))): draw.randint(1, 9) for _ in range(12)}
            assert spelling_variants.index_keys(word, frequent) & spelling_variants.index_keys(other, frequent)


def test_no_words_give_no_variants(spark):
    assert spelling_variants.spelling_variants(spark.createDataFrame([], "word string")).count() == 0


ODD_TEXTS = [
    None,
    "",
    " ",
    "a",
    "Plain words, then numbers 12345 and don't.",
    "  two  spaces\n\nand lines\t",
    "naïve café — ﬁne ½ Ⅷ",
    "日本語のテキスト 🎉🎉 👩‍👩‍👧",
    "a ▁ mark that one side takes for a space",
    "<|endoftext|> <s> <0x41> [UNK]",
    "x" * 3000 + " " + "ab " * 4000,
    "\x00 \x7f \r\n",
    "Plain words, then numbers 12345 and don't.",
]


def _tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, token_alignment.BYTE_TOKENIZER), os.path.join(folder, token_alignment.PIECE_TOKENIZER)


def _plain_groups(text: str | None, a_side, b_side) -> list[tuple[list[int], list[int]]]:
    if not text:
        return []
    a, b = a_side.encode_slowly(" " + text), b_side.encode([text])[0]
    data = (" " + text).encode()
    if any(b"".join(side.pieces[i] for i in ids) != data for side, ids in ((a_side, a), (b_side, b))):
        return []
    groups, a_end, b_end = [([], [])], 0, 0
    a, b = a[::-1], b[::-1]
    while a or b:
        if a_end <= b_end and a:
            groups[-1][0].append(a.pop())
            a_end += len(a_side.pieces[groups[-1][0][-1]])
        else:
            groups[-1][1].append(b.pop())
            b_end += len(b_side.pieces[groups[-1][1][-1]])
        if a_end == b_end:
            groups.append(([], []))
    return groups[:-1]


@pytest.mark.parametrize("written_links, common_links", [(1 << 12, 1 << 18), (1, 20)])
def test_alignment_equals_merging_one_by_one(spark, monkeypatch, written_links, common_links):
    monkeypatch.setattr(token_alignment, "WRITTEN_LINKS", written_links)
    monkeypatch.setattr(token_alignment, "COMMON_LINKS", common_links)
    monkeypatch.setattr(token_alignment, "STRETCH_BYTES", 16)
    paths = _tokenizers()
    a_side, b_side = byte_encoding.load_byte_encoding(paths[0]), token_alignment.load_piece_encoding(paths[1])
    groups = [_plain_groups(text, a_side, b_side) for text in ODD_TEXTS]
    links = [Counter((a, b) for a_ids, b_ids in g for a in a_ids for b in b_ids) for g in groups]
    held = Counter(pair for found in links for pair in found)
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)

    aligned = token_alignment.align_tokens(_documents(spark, ODD_TEXTS), *paths)
    written = {r.doc_id: r.groups for r in aligned.select("doc_id", "groups").collect()}
    path = spark.conf.get("spark.checkpoint.dir") + f"/aligned-{written_links}"
    aligned.selectExpr("*", "doc_id AS row").drop("groups").write.parquet(path)
    rated = {r.doc_id: r for r in token_alignment.rate_links(spark.read.parquet(path)).collect()}
    for i, (found, pairs) in enumerate(zip(groups, links, strict=True)):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in found)
        assert written[i] == text, ODD_TEXTS[i]
        row = rated[i]
        assert (row.n_a, row.n_b, row.n_groups) == (sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found))
        assert row.n_links == sum(pairs.values())
        assert row.n_best == sum(n for p, n in pairs.items() if held[p] == most[p[0]])
        assert row.count_sum == sum(n * held[p] for p, n in pairs.items())
    assert not groups[8] and groups[9]


def test_aligning_a_folder_gives_digests(spark, tmp_path):
    _documents(spark, ["one two", None]).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in token_alignment.align_corpus(spark, str(tmp_path)).collect()}
    paths = _tokenizers()
    groups = token_alignment.align_tokens(_documents(spark, ["one two"]), *paths).first().groups
    assert rows[0].groups_sha256 == hashlib.sha256(groups.encode()).hexdigest()
    assert (rows[1].groups_sha256, rows[1].count_sum, rows[1].n_best) == ("", 0, 0)
    empty = token_alignment.align_tokens(_documents(spark, []), *paths)
    assert empty.count() == 0


def test_fast_and_slow_encodings_agree():
    encoding = byte_encoding.load_byte_encoding(_tokenizers()[0])
    draw = random.Random(1)
    for text in [t for t in ODD_TEXTS if t] + ["".join(draw.choices(" \n\tabZ9'é語🎉.s", k=30)) for _ in range(500)]:
        assert encoding.encode(text) == encoding.encode_slowly(text)
    assert len(encoding.encode(" " * 1_000_000)) == 1_000_000
    assert b"".join(encoding.pieces[i] for i in encoding.encode("\n" * 1_000_000)) == b"\n" * 1_000_000


MIT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this\n software and associated documentation files"

LICENSE_TEXTS = [
    None,
    "",
    "no notice, only a limit license",
    "Released under the MIT License. Later: the mit\n\n license",
    "(c) GNU General  Public-License v3; APACHE LICENSE",
    "mit licenses and summit license",
    "Licensed under CC BY-NC 4.0.",
    "Licensed under CC BY 4.0.",
    "word " * 500 + MIT + " word" * 500,
    "word " * 500 + MIT.replace("software", "program") + " word" * 500,
    " word word word word ".join(MIT.split()),
    "École mit license, naïve",
    "mit license " * 3000,
]


def _plain_licenses(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places, labels = [], set()
    for phrase, label in licenses.PHRASES.items():
        parts = phrase.split()
        found = [i for i in range(len(words)) if words[i : i + len(parts)] == parts]
        places += found
        labels |= {label} if found else set()
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


def test_named_licenses_equal_a_plain_search(spark):
    texts = LICENSE_TEXTS + LICENSE_TEXTS[-2:]
    for row in licenses.find_licenses(_documents(spark, texts)).collect():
        found = (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels)
        assert found == _plain_licenses(texts[row.doc_id]), texts[row.doc_id]
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1


def test_notices_are_found_where_their_words_stand_together(spark):
    rows = {r.doc_id: r for r in licenses.find_licenses(_documents(spark, LICENSE_TEXTS)).collect()}
    assert [rows[i].labels for i in (2, 6, 7, 8, 9, 10)] == ["", "cc-by-nc", "cc-by", "mit", "mit", ""]
    assert rows[8].score == 1.0 and 0.9 <= rows[9].score < 1.0 and rows[10].score == 0.0
    assert licenses.find_licenses(_documents(spark, [])).count() == 0


def test_prefix_filter_loses_no_block(spark):
    """Every place where enough words of a notice stand close together is found."""
    draw = random.Random(6)
    notices = [("long", "a b c d e f g h i j"), ("short", "x y z")]
    texts = [" ".join(draw.choices("abcdefghijxyzuvw", k=draw.randint(1, 40))) for _ in range(300)]
    found = {r.doc_id: r for r in licenses.find_licenses(_documents(spark, texts), {"no name": "none"}, notices, 0.8).collect()}
    for i, text in enumerate(texts):
        words, labels = text.split(), set()
        for label, notice in notices:
            wanted = set(notice.split())
            if any(len(wanted & set(words[k : k + len(wanted)])) >= 0.8 * len(wanted) for k in range(len(words))):
                labels.add(label)
        assert labels <= set(found[i].labels.split(",")), text
