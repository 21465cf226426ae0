"""Stages of the corpus pipeline on small tables."""

import random

import corpus_pipeline
from molsieve.llm.mixing import SAMPLE_SHARE


def test_personal_data_of_missing_and_repeated_ids_is_redacted_once_per_row(spark):
    # All addresses and numbers are made up for the test.
    rows = [(None, "write to a.b@site.example today"), (None, "call +44 20 7946 0958 now"), (5, "mail c@d.example"),
            (5, "mail c@d.example"), (5, "nothing here"), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "length(text) n_chars")
    found = corpus_pipeline.redact_personal_data(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text or "", r.n_chars or 0) for r in found) == [
        (0, "call <phone> now", 16), (0, "write to <email> today", 22), (5, "mail <email>", 12), (5, "mail <email>", 12),
        (5, "nothing here", 12), (6, "", 0)]


def test_a_source_of_one_document_does_not_shrink_the_mix(spark):
    rows = [(i, "word " * 20, "en", f"host{i % 3}") for i in range(3000)] + [(9000, "word " * 20, "en", "rare")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {r.doc_id for r in corpus_pipeline.mix_sources(spark, docs, "").select("doc_id").collect()}
    assert 9000 in found and abs(len(found) / len(rows) - SAMPLE_SHARE) < 0.05


def invented_documents(spark):
    """Sentences made up for the tests in two invented languages, under column names that steps use themselves."""
    rows, rng = [], random.Random(5)
    for i in range(120):
        words = ["thing", "other", "with", "that"] if i % 2 else ["être", "où", "déjà", "leçon"]
        text = " ".join(rng.choice(words) + rng.choice("abcdefghij") for _ in range(30))
        rows.append((i, text, None if i % 5 == 0 else ["fr", "en"][i % 2], "host", len(text), float(i), "c", i))
    rows += [(7, "a text of its own under an id that occurs twice, with enough words to be kept by all", "en", "host", 1, 0.5, "c", 0),
             (None, rows[3][1], "en", "host", 1, 0.5, "c", 0), (500, None, "en", "host", 1, 0.5, "c", 0), (501, "123 ...", None, "host", 1, 0.5, "c", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score double, "
                                       "cell string, row_key long")


def test_language_stage_keeps_columns_and_fills_in_languages(spark):
    docs = invented_documents(spark)
    found = corpus_pipeline.identify_language(spark, docs, "")
    assert found.columns == docs.columns
    kept = {r.doc_id: r for r in found.filter("row_key > 0").collect()}
    assert all(kept[i].lang == ["fr", "en"][i % 2] and kept[i].score == i for i in range(1, 120))
    assert not {500, 501} & {r.doc_id for r in found.collect()}


def test_near_duplicates_go_without_other_texts_of_the_same_id(spark):
    docs = invented_documents(spark).filter("doc_id is null or doc_id < 8")
    found = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted(r.doc_id for r in found.collect()) == [0, 1, 2, 3, 4, 5, 6, 7, 7]


def test_documents_without_ids_are_drawn_one_by_one(spark):
    rows = [(None, f"text {i} " + "word " * 20, "en", "host") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert abs(corpus_pipeline.mix_sources(spark, docs, "").count() / len(rows) - SAMPLE_SHARE) < 0.05


def test_the_whole_pipeline_ends_with_token_ids(spark, tmp_path):
    invented_documents(spark).write.parquet(str(tmp_path / "documents.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n_tokens", "ids", "ends"]
    rows = found.collect()
    assert 40 < len(rows) < 123 and all(r.n_tokens == len(r.ids) > 0 for r in rows)
