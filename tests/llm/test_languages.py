"""Languages of short texts; what has no letter has no language."""

from carelog.llm import languages

# Sentences made up for the test.
KNOWN = {"en": "the house is on the hill and we went there with them",
         "de": "das Haus steht auf dem Berg und wir gingen mit ihnen dorthin"}


def test_languages_of_texts(spark):
    docs = spark.createDataFrame([(k, text, lang) for k in range(5) for lang, text in KNOWN.items()],
                                 "doc_id long, text string, lang string")
    texts = ["the hill and the house", "auf dem Berg steht das Haus", "½ ² ⅷ _ 12", "", None]
    asked = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = languages.identify_languages(asked, languages.learn_languages(docs))
    assert [r.lang_pred for r in found.orderBy("doc_id").collect()] == ["en", "de", "und", "und",
                                                                        "und"]
