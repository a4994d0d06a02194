"""The stages over made-up documents: what goes, what stays, and that no column is lost."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline


def test_stages_keep_clean_documents_and_all_columns(spark):
    """Made-up texts in two invented languages; the credential is invented too."""
    rng = random.Random(5)
    say = lambda n, vowels: " ".join("".join(rng.choice("bdklmnrst") + rng.choice(vowels) for _ in range(3)) for _ in range(n))
    item = say(40, "ae")
    texts = {k: (say(80, "ae" if k % 2 else "ou"), "aa" if k % 2 else "oo") for k in range(1, 41)}
    texts[41] = (texts[1][0] + " end", "aa")
    texts[42] = (say(30, "ae") + " " + item + " " + say(30, "ae"), "aa")
    texts[43] = (say(60, "ou") + " password=hunter2hunter2 " + say(20, "ou"), "oo")
    texts[44] = ("12 34 ½", "aa")
    rows = [(k, text, lang, f"s{k % 3}", len(text), "own", k, "mine", "old") for k, (text, lang) in texts.items()]
    rows += [(None, texts[42][0] + " more", "aa", None, None, None, None, None, None), (45, None, None, None, None, None, None, None, None),
             (46, "", "oo", "s1", 0, None, None, None, None), (None, say(70, "ou"), None, "s2", 5, "kept", None, None, None)]
    folder = tempfile.mkdtemp(prefix="pipeline-")
    schema = ("doc_id long, text string, lang string, source string, n_chars long, language string, secrets int, mix string, "
              "component_id string")
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), schema)
        assert docs.columns == [f.split()[0] for f in schema.split(", ")], name
    kept = {r.doc_id: r for r in docs.collect()}
    assert set(kept) == {*range(1, 41), 43, None} and docs.count() == 42
    assert "hunter2" not in kept[43].text and kept[43].n_chars == len(kept[43].text)
    assert kept[None].language == "kept" and kept[7].secrets == 7 and kept[7].text == texts[7][0]
    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.columns == [*docs.columns, "copies"] and 0 < mixed.count() <= 42
    assert {r.mix for r in mixed.collect()} <= {"mine", None}


def test_stages_of_an_empty_table(spark):
    folder = tempfile.mkdtemp(prefix="pipeline-")
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
