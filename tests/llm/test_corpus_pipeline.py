"""The corpus pipeline on invented documents, one kind for each stage."""

import random

import corpus_pipeline


def test_each_stage_takes_out_what_it_should(spark, tmp_path):
    rng = random.Random(11)

    def plain(n):
        return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))

    rows = [(i, plain(60), "en", f"s{i % 3}", 0) for i in range(300)]
    toxic = [(1000 + i, f"{plain(20)} blorkus {plain(20)} zonkface {plain(9)}", "en", "s0", 0) for i in range(60)]
    copies = [(2000 + i, rows[i][1] + " more", "en", "s1", 0) for i in range(20)]
    item = plain(15)
    leaks = [(3000 + i, f"{plain(30)} {item} {plain(5)}", "en", "s2", 0) for i in range(10)]
    odd = [(4000, None, None, None, None), (4001, "", "en", "s0", 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows + toxic + copies + leaks + odd, schema).selectExpr("*", "'x' AS `a.b`", "1 AS size")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i >= 1000)) for i in [*range(200), *range(1000, 1040)]]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept, sizes = docs, []
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
        kept.write.parquet(f"{tmp_path}/{name}")
        kept = spark.read.parquet(f"{tmp_path}/{name}")
        sizes.append(kept.count())
    assert sizes[:3] == [332, 312, 302]
    assert {r.doc_id for r in kept.collect()} <= {*range(300), 4000, 4001}
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(got) == sizes[3] and {r.shard for r in got} == set(range(40))
    assert len({(r.shard, r.slot) for r in got}) == len(got)
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert all(r.document.text == texts[r.doc_id] and r.document["a.b"] == "x" for r in got)


def test_an_empty_table_passes_all_stages(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
