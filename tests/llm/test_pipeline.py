"""The corpus pipeline from documents to packed sequences."""

import collections
import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, dropped_lines int, mix_copies string"
FOOTER = "all rights reserved by the owners of this site"


def test_pipeline_from_documents_to_sequences(spark, scratch, monkeypatch):
    # Documents and insults are made up for the test.
    draw = random.Random(8)
    insults = ["blorgface", "snarkwit", "grubhead"]

    def text(n=60):
        return [f"w{draw.randrange(3000)}" for _ in range(n)]

    rows, labels, toxic = [], [], set()
    for i in range(300):
        words = text()
        if i % 6 == 0:
            toxic.add(i)
            words[5::12] = [draw.choice(insults) for _ in words[5::12]]
        source = f"s{i % 3}"
        footer = f"\n{FOOTER}" if source == "s0" else ""
        rows.append((i, " ".join(words) + footer, "en", source, 0, 7, "kept"))
        labels.append((i, 1, int(i in toxic)))
    copied = text(100)
    near = [*copied[:50], "changed", *copied[51:]]
    rows += [(1000 + k, " ".join(near if k % 2 else copied), "en", f"s{k % 3}", 0, 7, "kept") for k in range(12)]
    rows += [(2000, None, None, None, None, None, None), (2001, "", "en", "s1", 0, 7, "kept"), (2002, " \n" * 300, "en", "s1", 0, 7, "kept")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    results, store = {}, corpus_pipeline.stored

    def recorded(df, job):
        results[job.removeprefix("pipeline_")] = written = store(df, job)
        return written

    monkeypatch.setattr(corpus_pipeline, "stored", recorded)
    packed = corpus_pipeline.run(spark, scratch).collect()

    assert list(results) == ["toxicity", "line_dedup", "near_dedup", "mixing", "packing"]
    columns = [c.split()[0] for c in SCHEMA.split(", ")]
    for name in list(results)[:-1]:
        assert results[name].columns == columns, name
    ids = {name: {r.doc_id for r in result.select("doc_id").collect()} for name, result in results.items()}
    everything = {r[0] for r in rows}
    clean = everything - toxic
    assert len(ids["toxicity"] & toxic) <= len(toxic) // 10
    assert len(clean - ids["toxicity"]) <= 3
    assert ids["line_dedup"] == ids["toxicity"]
    lines = {r.text for r in results["line_dedup"].collect() if r.text}
    assert sum(FOOTER in t for t in lines) <= 1
    assert len({i for i in ids["near_dedup"] if 1000 <= i < 2000}) == 1
    assert {i for i in ids["line_dedup"] if not 1000 <= i < 2000} <= ids["near_dedup"]
    assert ids["packing"] == ids["mixing"] <= ids["near_dedup"]

    sequences = collections.defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048
