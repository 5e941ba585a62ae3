"""Test language identification by training on labelled rows and predicting held-out rows."""

import random

import pyarrow as pa
from pyspark.sql.functions import col

from groundstop.llm.language_id import filter_by_language_score, train_language_model
from groundstop.llm.queries import document_languages, read_table
from tests.llm.corpora import DOCS_SCHEMA, EDGE_CASE_DOCS, create_df

LABELLED_DOCS_SCHEMA = DOCS_SCHEMA.append(pa.field("lang", pa.string()))

# Synthetic languages. Languages in the same family share most of their syllables.
SYLLABLES = {
    "da": "ska ten gar hus øj",
    "no": "ska ten gar hus kje",
    "sv": "ska ten gar hus äck",
    "es": "la mo ri ca ción",
    "pt": "la mo ri ca ção",
    "xx": "ка ро ни ст вы",
}


def random_sentence(lang, seed, num_words=30):
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=2)) for _ in range(num_words)
    )


def predict_languages(spark, model, texts):
    predictions_df = create_df(spark, list(enumerate(texts))).select(
        "doc_id", model.predict(col("text"))
    )
    return [tuple(prediction) for _, prediction in sorted(predictions_df.collect())]


def test_distinguishes_languages_in_the_same_family(spark):
    docs = [
        (i, random_sentence(lang, i), lang) for lang in SYLLABLES for i in range(60)
    ]
    docs += [(None, random_sentence("da", i), "da") for i in range(600)] + docs[:5]
    docs += [(doc_id, text, None) for doc_id, text in EDGE_CASE_DOCS] + [
        (1, None, "zz"),
        (2, "12", "zz"),
    ]
    model = train_language_model(
        create_df(spark, docs, LABELLED_DOCS_SCHEMA), per_language=50
    )
    assert model.families == [["da", "no", "sv"], ["es", "pt"], ["xx"]]

    cases = [
        (lang, random_sentence(lang, -i).upper())
        for lang in SYLLABLES
        for i in range(1, 20)
    ]
    cases.append(
        ("pt", random_sentence("sv", 0, 2000) + random_sentence("pt", 0, 150_000))
    )
    predictions = predict_languages(spark, model, [text for _, text in cases])
    assert [lang for lang, _ in predictions] == [lang for lang, _ in cases]
    assert all(0.5 < score <= 1 for _, score in predictions)
    assert predict_languages(spark, model, [None, "", " 12 ?! 🙂"]) == [("und", 0)] * 3

    docs_df = create_df(
        spark, [(1, random_sentence("no", 99)), (2, "数据处理"), (3, None), (4, "...")]
    )
    filtered_df = filter_by_language_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [1]


def test_single_language_and_empty_models_return_predictions(spark):
    single_language_model = train_language_model(
        create_df(spark, [(1, "abc", "en")], LABELLED_DOCS_SCHEMA)
    )
    assert predict_languages(spark, single_language_model, ["xyz", "1"]) == [
        ("en", 1),
        ("und", 0),
    ]
    empty_model = train_language_model(create_df(spark, [], LABELLED_DOCS_SCHEMA))
    assert predict_languages(spark, empty_model, ["xyz"]) == [("und", 0)]
    assert predict_languages(spark, single_language_model, []) == []
    filtered_df = filter_by_language_score(
        create_df(spark, [(1, "xyz"), (2, "42"), (3, None)]), empty_model
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    predictions_df = document_languages(spark, sample_dir).where("held_out")
    rows = predictions_df.join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    ).collect()
    assert len(rows) > 250 and sum(
        row.lang == row.lang_pred for row in rows
    ) > 0.98 * len(rows)
