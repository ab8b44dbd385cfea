"""The stages of the corpus pipeline on the small tables: columns stay, each stage works on what the last one kept."""

import corpus_pipeline
from placeloom.llm.near_duplicates import drop_near_duplicates


def test_stages(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        docs = out.persist()
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > sizes[0] / 2
    last = corpus_pipeline.run(spark, folder)
    assert last.count() == sizes[-1] and last.filter("not lossless").count() == 0


def test_one_row_of_a_repeated_id_stays(spark):
    text = " ".join(map(str, range(80)))
    docs = spark.createDataFrame([("x", 3, text), ("x", 3, text), ("x", 5, text), ("x", None, text), ("y", 9, None)], "kept string, doc_id long, text string")
    got = drop_near_duplicates(docs)
    assert got.columns == docs.columns and sorted(map(tuple, got.collect()), key=str) == sorted([("x", 3, text), ("x", None, text), ("y", 9, None)], key=str)
