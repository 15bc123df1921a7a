"""Language identification trains on a bounded sample and classifies unseen texts."""

import numpy as np
from pyspark.sql import functions as F

from itemrank.llm import language_id
from itemrank.llm.frames import count_by_class, stratified_sample
from tests.llm.corpus import (
    SYLLABLES,
    collect_row_counts,
    documents,
    make_edge_case_rows,
    prose,
)

LANGUAGES = ["en", "en", *SYLLABLES]


def make_labelled_documents(spark, doc_ids: range, num_words: int):
    rows = [
        (doc_id, prose(doc_id, num_words, LANGUAGES[doc_id % 7]), LANGUAGES[doc_id % 7])
        for doc_id in doc_ids
    ]
    return documents(spark, rows, ", lang string")


def test_linear_svm_maximises_margin():
    angles = np.radians([20, 30, 60, 70])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    labels = np.array([1, 1, -1, -1])

    weights = language_id.fit_linear_svm(np.tile(points, (50, 1)), np.tile(labels, 50))

    np.testing.assert_allclose(points[1:3] @ weights, [1, -1], atol=0.05)


def test_classifies_unseen_texts_by_family_then_language(spark):
    model = language_id.train(make_labelled_documents(spark, range(350), 60))
    test_df = make_labelled_documents(spark, range(1000, 1350), 15)

    predictions = language_id.identify_language(test_df, model).join(
        test_df.select("doc_id", "lang"), "doc_id"
    )

    assert {
        family: list(classifier.classes)
        for family, classifier in model.languages.items()
    } == {
        "germanic": ["de", "en", "nl"],
        "romance": ["es", "fr"],
    }
    assert (
        predictions.filter("lang = lang_pred AND score BETWEEN 0.25 AND 1").count()
        >= 345
    )


def test_texts_without_letters_are_undetermined(spark):
    rows = [
        (1, prose(1), "en"),
        (2, prose(2, 80, "fr"), "tlh"),
        (3, "12 34 !", "xx"),
        (4, prose(4), None),
    ]
    docs = documents(
        spark,
        [*rows, *((*row, "en") for row in make_edge_case_rows())],
        ", lang string",
    )

    predictions = language_id.identify_language(docs, language_id.train(docs))
    untrained_predictions = language_id.identify_language(
        docs, language_id.train(docs.filter("lang IS NULL"))
    )

    undetermined = collect_row_counts(
        predictions.filter("lang_pred = 'und'"), "doc_id", "score"
    )
    assert undetermined.keys() == {(doc_id, 0) for doc_id in (3, -1, -2, -3, None)}
    assert collect_row_counts(predictions, "lang_pred").keys() == {
        ("en",),
        ("tlh",),
        ("und",),
    }
    assert collect_row_counts(untrained_predictions, "lang_pred", "score") == {
        ("und", 0): docs.count()
    }


def test_stratified_sample_is_bounded_and_keeps_rare_classes(spark):
    df = spark.range(20_000).select(
        F.expr("if(id < 5, 'rare', 'common') AS lang"), F.expr("string(id) AS text")
    )

    class_counts = collect_row_counts(
        stratified_sample(df, "lang", count_by_class(df, "lang"), 50), "lang"
    )

    assert class_counts == {("rare",): 5, ("common",): 50}
