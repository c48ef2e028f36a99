"""All insults in this module are synthetic test data."""

import random

import pytest
from pyspark.sql.functions import col, when

from quotelake.llm import queries
from quotelake.llm.corpus import Corpus, is_toxicity_holdout
from quotelake.llm.toxic_terms import learn_lexicon
from quotelake.llm.toxicity import (
    ENGLISH_INSULTS,
    TOXICITY_THRESHOLD,
    Lexicon,
    drop_toxic,
    with_toxicity,
)
from quotelake.settings import SettingError
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    bag,
    collect_by_doc_id,
    add_conflicting_columns,
    documents,
    get_final_plan,
    make_numbered_documents,
    generate_text,
)

EMPTY_LEXICON = Lexicon({})


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def test_matches_obfuscated_terms_but_not_benign_text(spark):
    lexicon = Lexicon(
        {"idiot*": 1, "loser": 1, "ass": 1, "shut up": 1, "trash": 1}, ["trash can*"]
    )
    cases = {
        "1d10t": ["idiot*"],
        "ІDІОТS": ["idiot*"],
        "ｉｄ\u200bｉ𝐨ｔ": ["idiot*"],
        "l\u0336o\u0336s\u0336e\u0336r\u0336": ["loser"],
        "10$3r!!": ["loser"],
        "loser$$$": ["loser"],
        "Shut,\n  UP": ["shut up"],
        "the trash cans": [],
        "trash can trash": ["trash"],
        "a closer class in room 455": [],
    }
    assert collect_by_doc_id(
        with_toxicity(make_numbered_documents(spark, cases), lexicon), "toxic_terms"
    ) == list(cases.values())


def test_score_matches_reference_implementation(spark):
    weights = {"bad": 1.0, "meh": 0.25}
    rng = random.Random(0)
    texts = [
        rng.choices(["bad", "meh", "not", "good"], [1, 1, 3, 40], k=n_words)
        for n_words in range(0, 600, 7)
    ]

    def reference_score(words):
        bigrams = zip(["", *words], words)
        total_weight = sum(
            weights.get(word, 0)
            for prev_word, word in bigrams
            if (prev_word, word) != ("not", "bad")
        )
        return 1 - 0.3 ** (300 * total_weight / (len(words) + 100))

    scored_df = with_toxicity(
        make_numbered_documents(spark, map(" ".join, texts)),
        Lexicon(weights, ["not bad"]),
    )
    assert collect_by_doc_id(scored_df, "toxicity") == pytest.approx(
        [reference_score(words) for words in texts]
    )
    assert get_final_plan(scored_df).count("over_batch(") == 1


def test_edge_case_rows_are_scored_and_preserved(spark):
    docs_df = add_conflicting_columns(
        documents(
            spark, [*EDGE_CASE_ROWS, (50, f"{VERY_LONG_TEXT} idiot"), (8, "you idiot")]
        )
    )
    scored_df = with_toxicity(docs_df)
    assert scored_df.columns == [*docs_df.columns, "toxic_terms"]
    scores = {
        row.doc_id: row.toxicity
        for row in scored_df.filter("toxicity > 0")
        .select("doc_id", "toxicity")
        .collect()
    }
    assert (
        scores.keys() == {8, 50}
        and scores[50] < 0.01
        and scores[8] > TOXICITY_THRESHOLD
    )
    assert bag(drop_toxic(docs_df)) == bag(
        docs_df.filter(~col("text").eqNullSafe("you idiot"))
    )
    assert drop_toxic(documents(spark, [])).collect() == []


def test_empty_lexicon_scores_zero_and_term_without_letters_is_rejected(spark):
    assert collect_by_doc_id(
        with_toxicity(make_numbered_documents(spark, ["idiot"]), EMPTY_LEXICON),
        "toxicity",
    ) == [0]
    with pytest.raises(SettingError, match="letter"):
        with_toxicity(make_numbered_documents(spark, ["idiot"]), Lexicon({"?*": 1}))


def test_learns_words_stems_and_exceptions_but_ignores_near_duplicates(spark):
    clean_texts = [f"{generate_text(seed, 60)} grumpet" for seed in range(200)]
    toxic_texts = [
        f"{generate_text(seed, 60)} yurk grump{generate_text(seed, 1)}"
        for seed in range(200, 230)
    ]
    toxic_texts[0] += " yurt"
    near_duplicates = [
        f"{generate_text(999, 400)} yurk innocent {i}" for i in range(40)
    ]
    label_rows = [(doc_id, int(doc_id >= 200)) for doc_id in range(270)]
    docs_df = add_conflicting_columns(
        make_numbered_documents(
            spark, [*clean_texts, *toxic_texts, *near_duplicates, None]
        )
    )
    lexicon = learn_lexicon(
        docs_df,
        labels(spark, [*label_rows, label_rows[0], (None, 1), (3, None), (270, 1)]),
        EMPTY_LEXICON,
    )
    assert (
        lexicon.weights.keys() == {"yurk", "grump*"}
        and min(lexicon.weights.values()) > 0.8
    )
    assert lexicon.exceptions == ("grumpet",)


def test_learns_rare_predictive_word_unless_it_cooccurs_with_common_insults(spark):
    clean_texts = [generate_text(seed, 60) for seed in range(1000)]
    common_insult_texts = [
        f"{generate_text(seed, 60)} yurk gworp snarf" for seed in range(1000, 1100)
    ]
    cooccurrence_texts = [
        f"{generate_text(seed, 60)} yurk gworp snarf innocent"
        for seed in range(1100, 1105)
    ]
    rare_insult_texts = [
        f"{generate_text(seed, 60)} zonk" for seed in range(1105, 1110)
    ]
    docs_df = make_numbered_documents(
        spark,
        [*clean_texts, *common_insult_texts, *cooccurrence_texts, *rare_insult_texts],
    )
    lexicon = learn_lexicon(
        docs_df,
        labels(spark, [(doc_id, int(doc_id >= 1000)) for doc_id in range(1110)]),
        EMPTY_LEXICON,
    )
    assert lexicon.weights.keys() == {"yurk", "gworp", "snarf", "zonk"}


@pytest.mark.parametrize(
    "marks", [[], [(0, 1)], [(0, 0)]], ids=["none", "toxic only", "clean only"]
)
def test_returns_base_lexicon_when_a_label_class_is_missing(spark, marks):
    assert (
        learn_lexicon(
            make_numbered_documents(spark, ["some words"]), labels(spark, marks)
        )
        == ENGLISH_INSULTS
    )


def test_query_has_high_precision_and_recall_on_holdout_set(spark, large_dir, tmp_path):
    corpus = Corpus(spark, large_dir)
    (tmp_path / "documents.parquet").symlink_to(f"{large_dir}/documents.parquet")
    flipped_label = when(is_toxicity_holdout(), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    corpus.read("labels").withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    holdout_df = queries.toxicity_scores(spark, str(tmp_path)).filter("held_out")
    confusion_matrix = bag(
        holdout_df.join(corpus.read("labels"), "doc_id").select("toxic", "predicted")
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        > 0.95
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0]) > 0.9
    )
