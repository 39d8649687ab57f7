"""Every corpus operator gives each odd row a defined result.

The texts are made up for these tests, addresses and credentials included.
"""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from carelog.llm import (
    bitmix,
    decontaminate,
    languages,
    neardup,
    pieces,
    privacy,
    quality,
    secrets,
    toxicity,
    urls,
)

ITEM = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
TEXTS = [None, "", " \n\t ", "word", "same words here again", "same words here again",
         f"before {ITEM} after", "x" * 30_000, "é ü ñ " * 3_000,
         "write to ann@example.org or token=abcdef123456"]
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "words string, score double, ids string, host string, rule string")


def make_docs(spark, texts=TEXTS):
    rows = [(k, t, ["en", "fr", None][k % 3], ["a", None][k % 2], len(t or ""), "w", 0.0, "i", "h",
             "r") for k, t in enumerate(texts)]
    if rows:
        rows += [rows[4], (None, "no id", *[None] * 8)]
    return spark.createDataFrame(rows, SCHEMA)


def vocabulary():
    return pieces.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))


def items(spark):
    return spark.createDataFrame([(1, ITEM), (1, ITEM), (2, None), (None, "same words")],
                                 "item_id long, text string")


def toxic_examples(spark):
    return spark.createDataFrame([("fine text", 0), ("bad text", 1), (None, 0)],
                                 "text string, toxic int")


OPERATORS = {
    "quality": lambda s, d: quality.judge_documents(d),
    "neardup": lambda s, d: neardup.near_duplicates(d),
    "decontaminate": lambda s, d: decontaminate.contamination(d, items(s)),
    "secrets": lambda s, d: d.select("doc_id", secrets.secret_spans(F.col("text"))),
    "pieces": lambda s, d: pieces.tokenize(d, vocabulary()),
    "privacy": lambda s, d: privacy.find_personal_data(d),
    "languages": lambda s, d: languages.identify_languages(d, languages.learn_languages(d)),
    "toxicity": lambda s, d: toxicity.score_toxicity(d, toxic_examples(s)),
    "bitmix": lambda s, d: bitmix.score_texts(d, F.lit(True)),
    "urls": lambda s, d: urls.filter_urls(d, id_col="doc_id", url="text"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_result_per_row(spark, name):
    docs = make_docs(spark)
    rows = OPERATORS[name](spark, docs).collect()
    assert sorted(str(r.doc_id) for r in rows) == sorted(str(r.doc_id) for r in docs.collect())


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(spark, name):
    assert OPERATORS[name](spark, make_docs(spark, [])).collect() == []


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES[:-1]])
def test_stages_return_the_same_columns(spark, tmp_path, stage):
    items(spark).write.parquet(str(tmp_path / "benchmark.parquet"))
    for docs in (make_docs(spark), make_docs(spark, [])):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        assert kept.count() <= docs.count()
