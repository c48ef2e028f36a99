import numpy as np
import pytest
from pyspark.sql.functions import col

from quotelake.llm import queries
from quotelake.llm.characters import build_translation_table, normalize_words
from quotelake.llm.corpus import Corpus
from quotelake.llm.language import (
    drop_unidentified,
    iter_subword_buckets,
    train_language_model,
    with_language,
)
from quotelake.settings import SettingError
from tests.llm.texts import (
    SYLLABLES,
    bag,
    collect_by_doc_id,
    documents,
    make_numbered_documents,
    make_edge_case_documents,
    generate_text,
)

# Three synthetic languages. The last two share most of their syllables.
LANGUAGES = {
    "one": SYLLABLES,
    "two": "sch ung ei ö ach tz en er".split(),
    "three": "sch ung ei ö ach tz ij oo".split(),
}


def labelled(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string")


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (generate_text(seed, 1 + seed % 50, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for seed in range(150)
    ]
    return labelled(
        spark,
        [*rows, *[rows[0]] * 300, (None, "one"), ("123", "four"), ("no label", None)],
    )


@pytest.fixture(scope="module")
def model(training):
    return train_language_model(training)


def test_long_text_subwords_match_per_word_subwords():
    translation_table = build_translation_table()
    words = generate_text(0, 3_000).split()

    def get_buckets(text):
        return np.concatenate(
            [*iter_subword_buckets(normalize_words(text, translation_table))]
        ).tolist()

    assert len(get_buckets("Abc!")) == len(
        ["a", "b", "c", " a", "ab", "bc", "c ", " ab", "abc", "bc ", " abc", "abc "]
    )
    assert sorted(get_buckets(", ".join(words))) == sorted(
        bucket for word in words for bucket in get_buckets(word)
    )


def test_classifies_unseen_texts_with_calibrated_confidence(spark, model):
    cases = [
        (lang, n_words, seed)
        for lang in LANGUAGES
        for n_words in (1, 40)
        for seed in range(1000, 1150)
    ]
    docs = make_numbered_documents(
        spark,
        [
            generate_text(seed, n_words, LANGUAGES[lang])
            for lang, n_words, seed in cases
        ],
    )
    predictions = sorted(with_language(docs, model).collect())
    is_correct = np.array(
        [row.language == lang for row, (lang, _, _) in zip(predictions, cases)]
    )
    confidence = np.array([row.language_confidence for row in predictions])
    is_long = np.array([n_words == 40 for _, n_words, _ in cases])
    assert model.languages == sorted(LANGUAGES)
    assert is_correct[is_long].all() and confidence[is_long].min() > 0.8
    assert is_correct[~is_long].mean() < 0.95
    assert confidence[~is_long].mean() == pytest.approx(
        is_correct[~is_long].mean(), abs=0.06
    )


def test_rejects_unknown_script_non_alphabetic_and_low_confidence_texts(spark, model):
    texts = [
        "Это совсем другой язык и другое письмо",
        "これは別の言語です",
        "12 + 30 = 42",
        "sch",
        generate_text(5, 30),
    ]
    docs = make_numbered_documents(spark, texts)
    assert (
        collect_by_doc_id(
            with_language(docs, model, min_confidence=0.1), "language_rejected"
        )
        == [True] * 3 + [False] * 2
    )
    assert (
        collect_by_doc_id(drop_unidentified(docs, model, min_confidence=0.95), "text")
        == texts[-1:]
    )


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    text = f"{generate_text(0, 3_000)} {generate_text(0, 20_000, LANGUAGES['two'])}"
    assert collect_by_doc_id(
        with_language(make_numbered_documents(spark, [text]), model), "language"
    ) == ["two"]


def test_handles_edge_case_rows(spark, model):
    docs = make_edge_case_documents(spark)
    predictions_df = with_language(docs, model)
    assert predictions_df.columns == [
        *docs.columns,
        "language_confidence",
        "language_rejected",
    ]
    for row in predictions_df.collect():
        prediction = (row.language, row.language_confidence, row.language_rejected)
        assert (prediction == ("und", 0, True)) != any(map(str.isalpha, row.text or ""))
    assert drop_unidentified(docs, model).columns == docs.columns
    assert with_language(documents(spark, []), model).collect() == []


def test_training_is_independent_of_row_order_and_partitioning(training):
    baseline_model, repartitioned_model = (
        train_language_model(df, max_documents=60)
        for df in (training, training.repartition(5))
    )
    assert (
        np.array_equal(baseline_model.embeddings, repartitioned_model.embeddings)
        and baseline_model.sharpness == repartitioned_model.sharpness
    )


@pytest.mark.parametrize(
    ("rows", "language"), [([], "und"), ([("only text", "only")], "only")]
)
def test_model_with_zero_or_one_language_rejects_only_non_alphabetic_texts(
    spark, rows, language
):
    predictions_df = with_language(
        make_numbered_documents(spark, ["words", "?"]),
        train_language_model(labelled(spark, rows)),
    )
    assert bag(predictions_df.select("language", "language_rejected")) == bag(
        [(language, False), ("und", True)]
    )


def test_rejects_sample_size_too_small_for_language_count(training):
    with pytest.raises(SettingError, match="max_documents"):
        train_language_model(training, max_documents=2)


def test_query_has_high_accuracy_and_low_rejection_rate_on_held_out_documents(
    spark, small_dir
):
    predictions_df = queries.language_predictions(spark, small_dir).filter("held_out")
    joined_df = predictions_df.join(
        Corpus(spark, small_dir).read("documents"), "doc_id"
    )
    counts = bag(joined_df.select((col("lang") == col("lang_pred")) & ~col("rejected")))
    assert counts[(True,)] / counts.total() > 0.98
