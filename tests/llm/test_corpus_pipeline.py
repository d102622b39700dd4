import corpus_pipeline
from scorebook.llm.common import read, stored
from scorebook.llm.quality_rules import add_statistics


def test_stages_keep_clean_documents_and_their_columns(spark, sf001):
    docs = read(spark, sf001, "documents")
    labels = {r.doc_id: r.quality for r in read(spark, sf001, "labels").collect()}
    columns, before = docs.columns, {r.doc_id: r.text for r in docs.collect()}
    counted = stored(add_statistics(docs), "counted").where("n_words >= 10 AND 100 * n_repeat_words <= 20 * n_words")
    within_limits = {r.doc_id for r in counted.select("doc_id").collect()}
    for (name, stage), least in zip(corpus_pipeline.STAGES[:-1], (0.8, 0.7, 0.9, 1)):
        docs = stage(spark, docs, sf001)
        assert docs.columns == columns
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        after = {r.doc_id: r.text for r in docs.collect()}
        assert set(after) <= set(before) and len(after) >= least * len(before), name
        if name == "quality rules":
            assert sum(labels.get(i) == 0 for i in after) <= 0.05 * sum(q == 0 for q in labels.values())
# Good texts go only where the fixed limits on length and repetition demand it.
            assert all(i in after for i, q in labels.items() if q == 1 and i in within_limits)
        before = after
    packed = corpus_pipeline.pack_texts(spark, docs, sf001).collect()
    assert {p.doc_id for p in packed} == set(before)


def test_empty_table_and_odd_columns(spark, sf001):
    rows = [(1, None, None, None, 0, 1, "x"), (1, "", "en", "a", 0, 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, kept int, n_words string")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf001).columns == docs.columns
        assert stage(spark, docs, sf001).count() == (0 if name == "quality rules" else 2)
        assert stage(spark, docs.limit(0), sf001).count() == 0
