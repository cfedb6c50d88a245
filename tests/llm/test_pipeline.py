import random

import corpus_pipeline


def write_tables(spark, folder, docs, labels):
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_all_stages_on_odd_texts(spark, tmp_path, words):
    chooser = random.Random(3)
    prose = lambda size: " ".join(chooser.choices(words, k=size))
    good, passage = [prose(150) for _ in range(60)], prose(70)
    odd = [None, "", " ", "x", " " * 100_000, "word " * 50_000, "\x00\x85\ufeff"]
    shared = [prose(80) + " " + passage + " " + prose(80) for _ in range(4)]
    texts = good + odd + shared + good[:5] + [good[6] + " end"]
    docs = [(i, text, None, "web", len(text or "")) for i, text in enumerate(texts)]
    write_tables(spark, str(tmp_path), docs + docs[:3], [(i, 1, 0) for i in range(60)] + [(61, 0, None), (None, 1, 1)])
    stage_docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        stage_docs = stage(spark, stage_docs, str(tmp_path))
        if name != "best-fit packing":
            assert stage_docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
            kept.append({r.doc_id: r.text for r in stage_docs.collect()})
    assert len(set(range(60)) & set(kept[0])) >= 55
    copies = [{i, 67 + 4 + i} for i in range(5)] + [{6, 76}]
    assert all(len(pair & set(kept[1])) == 1 for pair in copies if pair & set(kept[0]))
    assert not any(passage in (text or "") for text in kept[2].values())
    pieces = stage_docs.collect()
    assert {p.doc_id for p in pieces} == set(kept[2]) and all(0 < p.length <= 1024 for p in pieces)
    assert sorted(map(tuple, corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "piece", "length").collect())) == sorted(
        (p.doc_id, p.piece, p.length) for p in pieces)


def test_empty_tables(spark, tmp_path):
    write_tables(spark, str(tmp_path), [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
