"""Documents that only resemble benchmark questions stay; each row is judged by its own text."""

from garoa.llm import decontaminate

SCHEMA = "doc_id long, text string, key string, row int"


def left(spark, texts, questions):
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in texts], SCHEMA)
    kept = decontaminate.drop_leaks(docs, spark.createDataFrame([*enumerate(questions)], "item_id long, text string"))
    assert kept.columns == docs.columns
    return sorted((r.doc_id or 0, r.text) for r in kept.collect())


def test_common_phrases_with_another_name_are_no_leak(spark):
    asked = ["How old is Ann?", "Where is Rome", "What is 17 plus 25 minus 8?"]
    texts = [(1, "How old is Max then"), (2, "so How old is Ann? we ask"), (3, "Where is Oslo"), (4, "What is 40 plus 25 minus 9? Well"), (5, "how old is ann?")]
    assert left(spark, texts, asked) == [(1, texts[0][1]), (3, texts[2][1])]


def test_rows_are_judged_one_by_one(spark):
    question = "A train leaves the old town at noon and needs two hours to the coast, when does it arrive there"
    texts = [(None, question), (None, "clean"), (7, question), (7, "clean"), (7, "clean"), (8, None), (9, "")]
    assert left(spark, [t for t in texts if t[1] is not None], [question]) == [(0, "clean"), (7, "clean"), (7, "clean"), (9, "")]
    assert left(spark, [(8, None)], [question]) == [(8, None)] and left(spark, [], [question]) == []
