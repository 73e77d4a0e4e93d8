"""Operators work in any order in one session: functions sent to tasks must not drag the session along."""

from garoa.llm import collocations, corpus, decontaminate, ranked_search, toxicity


def test_operators_run_after_the_word_count(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g h i", "en"), (2, None, None)], "doc_id long, text string, lang string")
    assert [r[0] for r in docs.select(corpus.count_words("text")).collect()] == [9, 0]
    asked = docs.select(docs.doc_id.alias("item_id"), "text")
    assert collocations.mine_collocations(docs, least=1).count() > 0
    assert ranked_search.search(docs, asked).count() == 1
    assert decontaminate.drop_leaks(docs, asked).count() == 1
    assert toxicity.drop_toxic(docs, toxicity.fit(["a b"], [0])).count() == 2
