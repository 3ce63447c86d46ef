import pytest
from pyspark.sql import functions as F

from saleslake.llm import quality_classifier, staging, surrogates


def test_surrogates_keep_columns_of_any_name(spark):
    # Made-up contact details.
    rows = [(1, "mail ann@example.org or call 212-555-0187", "a", "b", "c", 9), (2, None, "d", "e", "f", 9), (3, "nothing here", "g", "h", "i", 9)]
    df = spark.createDataFrame(rows, ["_key", "text", "_new", "a.b", "row", "n_entities"])
    got = sorted(surrogates.replace_personal_data(df, "secret").collect())
    assert [tuple(r)[2:5] for r in got] == [r[2:5] for r in rows]
    assert "ann@example.org" not in got[0].text and "555-0187" not in got[0].text
    assert [r.n_entities for r in got] == [2, 0, 0]
    only_text = surrogates.replace_personal_data(df.select("text"), "secret")
    assert only_text.columns == ["text", "n_entities"] and only_text.count() == 3


def test_without_ratings_every_text_has_grade_zero(spark):
    documents = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    for ratings in (spark.createDataFrame([], "doc_id long, grade int"), spark.createDataFrame([(1, None), (7, 2)], "doc_id long, grade int")):
        graded = quality_classifier.grade(documents, *quality_classifier.train(documents, ratings))
        assert graded.where(F.col("expected_grade") < 1e-9).count() == 2


def test_cluster_without_a_shared_folder_is_refused():
    class Context:
        master = "spark://host:7077"
        getCheckpointDir = staticmethod(lambda: None)

    class Session:
        sparkContext = Context
        conf = {}

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        staging.shared_folder(Session, "x")
