"""The whole pipeline on a small folder of tables made up here, with null ids, shared ids and exact copies."""

from __future__ import annotations

import random

import corpus_pipeline


def prose(r: random.Random, n: int) -> str:
    return " ".join(r.choice("bdklmnprst") + r.choice("aeiou") + r.choice(["n", "rt", "s", "lm", ""]) + r.choice("aeiou") for _ in range(n))


def test_decisions_concern_single_rows(spark, tmp_path):
    r = random.Random(21)
    passage = prose(r, 40)
    clean = [prose(r, 120) for _ in range(8)]
    near = clean[0].replace(clean[0].split()[60], "other", 1)
    rows = [(1, clean[0]), (2, near), (3, clean[1]), (3, clean[1]),  # a near copy and an exact repeat
            (4, clean[2]), (4, f"{passage} {prose(r, 40)}"),  # one id, one of the texts contaminated
            (5, clean[3]), (5, clean[0]),  # one id, one of the texts a copy
            (None, clean[4]), (None, passage), (None, clean[5]), (6, None), (7, ""), (8, clean[6])]
    docs = spark.createDataFrame([(i, t, "en", f"site {n}", len(t or "")) for n, (i, t) in enumerate(rows)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
    got = sorted(((x["doc_id"], x["text"]) for x in kept.collect()), key=str)
    want = [(1, clean[0]), (3, clean[1]), (4, clean[2]), (5, clean[3]), (None, clean[4]), (None, clean[5]), (6, None), (7, ""), (8, clean[6])]
    assert got == sorted(want, key=str)
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted((x["doc_id"] for x in pieces if x["start"] == 0), key=str) == sorted((i for i, _ in want), key=str)
