import os

import pytest

import corpus_pipeline


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no tokenizer files")
def test_stages_take_odd_rows_and_nothing(spark, tmp_path):
    words = "one two three four five six seven eight nine ten eleven twelve"
    # The insults are made up for this test.
    rows = [(i, f"{words} {i} idiot scum" if i % 4 == 0 else f"{words} number{chr(97 + i)} {i}\n{i * 'x '}", "en", "a", 5)
            for i in range(24)]
    rows += [(30, None, None, None, None), (31, "", "en", "b", 0), (31, "", "en", "b", 0), (32, "word " * 50_000, "en", "b", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for name, table in (("some", docs), ("none", docs.limit(0))):
        folder = str(tmp_path / name)
        table.write.parquet(f"{folder}/documents.parquet")
        table.selectExpr("doc_id", "int(text like '%idiot%') as toxic").write.parquet(f"{folder}/labels.parquet")
        left = table
        for _, stage in corpus_pipeline.STAGES[:-1]:
            left = stage(spark, left, folder)
            assert left.columns == docs.columns
        out = corpus_pipeline.run(spark, folder).collect()
        assert not any(r.doc_id % 4 == 0 for r in out if r.doc_id < 24)
        assert bool(out) == (name == "some")
        if out:
            assert {32} <= {r.doc_id for r in out} and all(r.n_tokens == len(r.token_ids) for r in out)


def test_missing_and_reused_ids_lose_no_text(spark, tmp_path):
    texts = ["the river runs past the old mill and on to the sea", "bread is baked at night and sold before the sun is up",
             "nobody had told them that the last train left at nine", "a good map shows what is there and leaves out the rest"]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3]), (9, texts[2]), (None, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_near_copies(spark, docs, str(tmp_path)).collect()
    assert sorted(map(tuple, left), key=str) == sorted(rows[:4], key=str)
