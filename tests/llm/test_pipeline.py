import corpus_pipeline
from tests.llm.rows import prose, table


def test_stages_apply_their_decisions(spark, tmp_path):
    leak, passage = prose(77, 30), prose(78, 30)
    texts = [prose(i, 120) for i in range(40)]
    texts += [texts[0], texts[1] + " end", "12 34", None, prose(90, 50) + " " + leak + " " + prose(91, 50),
              prose(92, 90) + " " + passage, prose(93, 90) + " " + passage]
    docs = table(spark, texts, extra=False)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, str(tmp_path)).collect(), docs.schema)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id: r for r in docs.collect()})
    assert {42, 43} == set(range(47)) - set(kept[0])
    assert set(kept[0]) - set(kept[1]) == {40, 41}
    assert passage in kept[2][45].text and passage not in kept[2][46].text
    assert all(r.n_chars == len(r.text) for r in kept[2].values())
    assert set(kept[2]) - set(kept[3]) == {44}
    mix = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in mix} <= set(kept[3]) and max(r["copy"] for r in mix) <= 3


def test_a_long_text_of_one_language_stays(spark):
    docs = spark.createDataFrame(
        [(i, prose(i, 150, lang), lang, "s", 0) for i, lang in enumerate(["aa", "bb"] * 60)]
        + [(1000 + i, prose(500 + i, 300_000, lang), None, "s", 0) for i, lang in enumerate(["aa", "bb"])],
        "doc_id long, text string, lang string, source string, n_chars long")
    kept = {r.doc_id: r.lang for r in corpus_pipeline.keep_identified(spark, docs, "").select("doc_id", "lang").collect()}
    assert len(kept) == 122 and kept[1000] == "aa" and kept[1001] == "bb"


def test_repeated_ids_leave_one_row(spark):
    texts = [prose(i, 120) for i in range(5)]
    rows = [(0, texts[0]), (1, texts[1]), (1, texts[1]), (2, texts[2]), (2, texts[4]), (3, texts[3])]
    docs = spark.createDataFrame([(i, t, "aa", "s", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = sorted((r.doc_id, r.text) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect())
    assert kept == [(0, texts[0]), (1, texts[1]), (2, max(texts[2], texts[4])), (3, texts[3])]


def test_documents_without_id_pass_all_stages(spark, tmp_path):
    leak = prose(77, 30)
    texts = [prose(i, 120) for i in range(30)]
    rows = [(i, t) for i, t in enumerate(texts)] + [
        (None, texts[0]), (None, prose(50, 120)), (None, prose(50, 120)), (None, prose(51, 60) + " " + leak), (None, "12")]
    docs = spark.createDataFrame([(i, t, "aa", "s", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    mix = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.text for r in mix) == sorted([*texts, prose(50, 120)])
    assert len({r.doc_id for r in mix}) == 31 and all(r.doc_id is not None for r in mix)


def test_the_mix_keeps_columns_named_like_its_own(spark):
    docs = spark.createDataFrame([(i, prose(i, 40), "s", "mine", "old") for i in range(6)],
                                 "doc_id long, text string, source string, copies string, copy string")
    mix = corpus_pipeline.mix_to_targets(spark, docs, "")
    assert mix.columns == ["doc_id", "text", "source", "copies", "copy"]
    rows = mix.collect()
    assert {r.copies for r in rows} == {"mine"} and {r["copy"] for r in rows} <= {1, 2, 3} and len(rows) >= 6
