"""The whole corpus pipeline on small invented documents, odd rows included."""

from __future__ import annotations

import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, out_dir):
    draw = random.Random(4)
    # Invented languages, one per source pair; benchmark passages, near copies, repeated rows and rows without a language.
    parts = {"xx": ["ba", "lo", "ti", "re", "mu"], "yy": ["sch", "ung", "ein", "ver", "zu"]}
    text = lambda lang, n=80: " ".join("".join(draw.choice(parts[lang]) for _ in range(draw.randint(1, 5))) for _ in range(n))
    items = [text("xx", 20) for _ in range(3)]
    clean = {i: text("xx" if i % 2 else "yy") for i in range(400)}
    rows = {**clean, 500: clean[7], 501: clean[9] + " more", 600: items[0] + " " + text("xx", 30), 700: None, 701: "", 702: " \n", 703: "12 - 34", 704: text("xx", 30_000)}
    lang = lambda i: ("yy", "xx")[i % 2] if i < 400 else None
    frame = [(i, t, lang(i), f"s{i % 3}", len(t or ""), i) for i, t in rows.items()]
    spark.createDataFrame([*frame, frame[3], frame[3]], "doc_id long, text string, lang string, source string, n_chars long, `known language` int").write.parquet(f"{out_dir}/documents.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{out_dir}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{out_dir}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, out_dir).write.parquet(f"{out_dir}/{number}")
        after = spark.read.parquet(f"{out_dir}/{number}")
        assert after.columns[: len(docs.columns)] == docs.columns
        docs = after
        kept.append(sorted(r.doc_id for r in docs.collect()))
    known, single, uncopied, mixed, sharded = kept
    assert known == sorted([*(i for i in rows if not 700 <= i <= 703), 3, 3])
    assert len(single) == len(set(single)) == len(known) - 4 and set(clean) - {7, 9} <= set(single)
    assert uncopied == [i for i in single if i != 600]
    assert set(mixed) <= set(uncopied) and len(mixed) != len(uncopied) and sharded == mixed
    sizes = docs.groupBy("shard").count().toPandas()["count"]
    assert sizes.max() - sizes.min() <= 1
    assert corpus_pipeline.run(spark, out_dir).count() == len(sharded)
