import numpy as np
import pyarrow as pa
import pytest

from fraudmart.llm.byte_cnn import ByteCnn
from fraudmart.llm.language_id import train_language_identifier
from fraudmart.llm.queries import byte_cnn_languages, read
from tests.llm.corpora import (
    make_document,
    create_documents_df,
    is_held_out,
    create_documents_df_from_texts,
    generate_text,
    read_stored_rows,
)
from tests.support import sort_rows, rows_of


@pytest.fixture(scope="module")
def labelled(spark):
    """Return an imbalanced training set in which one language has 90% of the rows."""
    langs = ["en"] * 180 + ["de", "fr"] * 10
    return create_documents_df(
        spark,
        (
            make_document(doc_id, generate_text(doc_id, 100, lang), lang)
            for doc_id, lang in enumerate(langs)
        ),
    )


@pytest.fixture(scope="module")
def identifier(labelled):
    return train_language_identifier(labelled, max_windows=3000, steps_per_language=40)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteCnn(classes=3, widths=(2, 3), filters=4)
    network.kernels = [kernel.astype(float) for kernel in network.kernels]
    network.weights, network.bias = network.weights.astype(float), network.bias.astype(
        float
    )
    windows = rng.integers(0, 256, (6, 12), np.uint8)
    labels = rng.integers(0, 3, 6)

    def compute_perturbed_loss(parameter, delta):
        parameter += delta
        loss = -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()
        parameter -= delta
        return loss

    for parameter, gradient in zip(
        network.parameters, network.gradients(windows, labels)
    ):
        step = 1e-4 * np.sign(gradient)
        central_difference = (
            compute_perturbed_loss(parameter, step)
            - compute_perturbed_loss(parameter, -step)
        ) / 2
        assert (
            central_difference == pytest.approx((gradient * step).sum(), rel=1e-2)
            and central_difference > 0
        )


def test_predicts_a_training_language_unless_text_has_no_letters(spark, corpus):
    rows = read_stored_rows(corpus)
    predictions = rows_of(byte_cnn_languages(spark, corpus))
    texts = [(row["doc_id"], row["text"] or "") for row in rows]
    expected = [
        (doc_id, is_held_out(doc_id, 4), any(map(str.isalpha, text)))
        for doc_id, text in texts
    ]
    assert sort_rows(
        (doc_id, held_out, lang != "und") for doc_id, held_out, lang, _ in predictions
    ) == sort_rows(expected)
    training_langs = {
        row["lang"] for row in rows if not is_held_out(row["doc_id"], 4)
    } - {None}
    assert all(
        0 < score <= 1 if lang in training_langs else (lang, score) == ("und", 0)
        for *_, lang, score in predictions
    )


def test_accuracy_on_held_out_sample_documents(spark, sample):
    true_langs = {row["doc_id"]: row["lang"] for row in read_stored_rows(sample)}
    held_out = rows_of(
        byte_cnn_languages(spark, sample).filter("held_out"), "doc_id", "lang_pred"
    )
    assert (
        len(held_out) > 200
        and np.mean([true_langs[doc_id] == lang for doc_id, lang in held_out]) > 0.97
    )


def test_uses_full_text_and_identifies_minority_languages(identifier):
    texts = [
        generate_text("a", 3000, "en") + generate_text("b", 5000, "fr"),
        generate_text("c", 6, "de"),
        generate_text("d", 30, "de").upper(),
    ]
    assert identifier.identify(pa.array(texts)).field("language").to_pylist() == [
        "fr",
        "de",
        "de",
    ]


def test_training_is_independent_of_ids_row_order_and_partitioning(
    labelled, identifier
):
    retrained = train_language_identifier(
        labelled.drop("doc_id", "source").repartition(5), 3000, steps_per_language=40
    )
    assert np.array_equal(retrained.network.weights, identifier.network.weights)


def test_other_columns_pass_through(spark, identifier, odd_corpus):
    docs = read(spark, odd_corpus, "documents")
    predictions = identifier.predict(docs)
    assert (
        predictions.columns == docs.columns
        and dict(predictions.dtypes)["score"] == "double"
    )
    assert rows_of(predictions, "doc_id", "row", "guess") == rows_of(
        docs, "doc_id", "row", "guess"
    )


def test_predicts_undetermined_when_trained_without_labels(spark):
    untrained = train_language_identifier(
        create_documents_df(spark, [make_document(1, "some words", None)])
    )
    assert rows_of(
        untrained.predict(create_documents_df_from_texts(spark, ["some words"])),
        "lang_pred",
        "score",
    ) == [("und", 0)]
