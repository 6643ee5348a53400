import corpus_pipeline


def tables(spark, folder, docs):
    """Made-up documents and labels."""
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i % 2)) for i, *_ in docs if i is not None and i < 200]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def row(i, text, source="a"):
    return i, text, "en", source, len(text or "")


def test_stages_drop_cut_and_encode(spark, tmp_path):
    docs = [row(i, " ".join(f"{'vile ' * (i % 2)}{i}x{j}" for j in range(30))) for i in range(200)]
    passage = " ".join(f"shared{j}" for j in range(30))
    docs += [row(300, f"first {passage}"), row(301, f"{' '.join(f'own{j}' for j in range(200))} {passage} end"), row(302, docs[0][1]), row(303, "vile vile words here now"), row(304, None), row(305, "")]
    docs += [docs[4], docs[4], (306, "no source", None, None, None)]
    folder = tables(spark, tmp_path, docs)
    read = spark.read.parquet(f"{folder}/documents.parquet")
    mild = corpus_pipeline.drop_toxic(spark, read, folder)
    assert {r.doc_id for r in mild.collect()} == {i for i, *_ in docs if not (i < 200 and i % 2 or i == 303)}
    single = corpus_pipeline.drop_near_duplicates(spark, mild, folder)
    ids = sorted(r.doc_id for r in single.collect())
    assert ids == sorted({i for i, *_ in docs if not (i < 200 and i % 2 or i in (302, 303))})
    cut = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, single, folder).collect()}
    assert "shared" in cut[300] and "shared" not in cut[301] and cut[301].endswith("end")
    encoded = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in encoded} <= set(ids) and len(encoded) > 100


def test_no_documents(spark, tmp_path):
    folder = tables(spark, tmp_path, [row(1, "a")])
    spark.createDataFrame([], spark.read.parquet(f"{folder}/documents.parquet").schema).write.mode("overwrite").parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
