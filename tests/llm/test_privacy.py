"""Words that reveal personal data.

The texts are made up for these tests, addresses and names included.
"""

from carelog.llm import privacy


def reported(spark, texts):
    """The revealing words found in each text."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = privacy.find_personal_data(docs).orderBy("doc_id").collect()
    return [{texts[r.doc_id][s.start:s.end] for s in r.spans if s.kind == "term"} for r in rows]


def test_shared_passage_counts_in_every_text(spark):
    footer = "x " * 50 + "please ask zanzibar at ann@example.org for more " + "x " * 50
    texts = [f"story {k} {footer}" for k in range(10)] + [f"please ask for more {k}"
                                                          for k in range(600)]
    found = reported(spark, texts)
    assert found[:10] == [{"zanzibar"}] * 10
    assert not any(found[10:])


def test_names_at_the_edges_of_a_text(spark):
    colours = ["red", "green", "blue", "grey", "pink"]
    texts = [f"zanzibar ann@example.org likes {c} things" for c in colours]
    texts += [f"{c} things by bob@example.org quillon" for c in colours]
    texts += [f"he likes {c} things by {k}" for c in colours for k in range(100)]
    found = reported(spark, texts)
    assert found[:10] == [{"zanzibar"}] * 5 + [{"quillon"}] * 5
    assert not any(found[10:])


def test_words_cut_by_the_reach_are_no_neighbours(spark):
    reach = privacy.REACH
    for word, whole in (("abcd", True), ("xabcd", False)):
        text = f"{word} {'.' * (reach - 5)}ann@example.org{'.' * (reach - 5)} {word[::-1]}"
        row = spark.createDataFrame([(f" . {text} . ",)], "spaced string").selectExpr(
            "spaced", f"named_struct('start', {text.index('ann') + 2}, "
            f"'end', {text.index('org') + 5}) AS span")
        found = row.select(privacy.neighbours(row["spaced"], row["span"]).alias("w")).first().w
        assert found == ([word, word[::-1]] if whole else [])
