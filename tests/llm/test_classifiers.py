"""Tests for toxicity, quality and language models: formulas, edge cases and holdout accuracy."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.llm import characters, quality, queries
from cardsift.llm.characters import CharacterBatch
from cardsift.llm.language import LanguageModel, normalize_texts
from cardsift.llm.suffix_automaton import PADDING, PhraseCounter, SuffixAutomaton
from cardsift.llm.toxicity import ToxicityModel
from cardsift.plans.staging import local_table
from cardsift.sources.folders import Folder
from tests import brute_force
from tests.frames import read_pandas_table
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
)

# A synthetic toxic term, and the syllables of a second synthetic language.
INSULT = "grumblewort"
OTHER_SYLLABLES = "жа ки ло мур ще ты".split()


def labels(spark, rows):
    return local_table(
        spark, [(n, y, y) for n, y in rows], "doc_id long, toxic int, quality int"
    )


def held_out(scores_df, data_dir, table_name):
    return (
        scores_df.toPandas()
        .query("held_out")
        .merge(read_pandas_table(data_dir, table_name))
    )


def generate_toxic_text(seed: int) -> str:
    words = generate_text(seed, 90).split()
    return " ".join([*words[: seed % 80], INSULT, *words[seed % 80 :]])


@pytest.fixture(scope="module")
def toxicity(spark):
    rows = [
        (n, generate_text(n, 900) if n % 5 else generate_toxic_text(n))
        for n in range(200)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(200)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
    ]
    label_rows += [(n, 0) for n, _ in EDGE_CASE_ROWS]
    return ToxicityModel.fit(
        documents(spark, [*rows, *EDGE_CASE_ROWS]), labels(spark, label_rows)
    )


def test_locates_toxic_sentences_from_document_level_labels(spark, toxicity):
    sentence = f"Ba 😀 {INSULT.upper()}S, {INSULT}!"
    texts = [
        f"Ko mi. {sentence} Tu ren.",
        f"{LONG_TEXT}\n{sentence}",
        f"{sentence} {sentence}",
    ]
    for row in toxicity.score(documents(spark, list(enumerate(texts)))).collect():
        assert row.predicted == 1
        flagged_sentences = [
            texts[row.doc_id][span.start : span.end] for span in row.sentences
        ]
        assert flagged_sentences == [sentence] * texts[row.doc_id].count(sentence)


def test_sentence_scores_combine_by_noisy_or(spark):
    (batch,) = CharacterBatch.in_parts([b"bad"])
    weights = np.array([30 + math.log(0.3 / 0.7)])
    model = ToxicityModel(batch.hashes(*batch.words()), weights, bias=-30, leak=0.1)
    texts = ["Fine. Fine.", "Bad 1.5 bad", "Bad? Bad", "Bad. Fine. bad\n\nBAD . ."]
    actual = sorted(model.score(documents(spark, list(enumerate(texts)))).collect())
    assert [row.score for row in actual] == pytest.approx(
        [1 - 0.9 * 0.7**n for n in range(4)]
    )
    assert [len(row.sentences) for row in actual] == [0, 0, 2, 3]


def test_edge_case_rows_are_not_flagged_as_toxic(spark, toxicity):
    clean_df = documents(spark, EDGE_CASE_ROWS)
    blank_rows = toxicity.score(clean_df.where("doc_id < 9004")).collect()
    assert [row.score for row in blank_rows] == pytest.approx([toxicity.leak] * 3)
    filtered_df = toxicity.drop_toxic(
        documents(spark, [*EDGE_CASE_ROWS, (None, INSULT), (9008, INSULT)])
    )
    assert sort_rows(filtered_df.collect()) == sort_rows(clean_df.collect())


def test_toxicity_holdout_auc_and_accuracy(spark, sample_dir):
    holdout_pdf = held_out(
        queries.toxicity_scores(spark, sample_dir), sample_dir, "labels"
    )
    assert brute_force.roc_auc(holdout_pdf.toxic, holdout_pdf.score) >= 0.8
    assert (holdout_pdf.predicted == holdout_pdf.toxic).mean() >= 0.9


def test_document_statistics_match_hand_computed_values(spark):
    docs_df = documents(spark, [(1, "Ab ab.\nAb ab.\nlonger, 1#")])
    row = quality.compute_document_statistics(docs_df).first()
    sizes = dict(zip(quality.SIZE_FEATURES, np.expm1(row.statistics)))
    ratios = np.sin(row.statistics[len(sizes) :]) ** 2
    assert sizes == pytest.approx({"words": 6, "word_length": 15 / 6, "line_length": 2})
    char_ratios = [2 / 24, 1 / 24, 5 / 24, 2 / 24, 1 / 24, 1 / 24]
    assert ratios == pytest.approx(
        [*char_ratios, 5 / 6, 3 / 6, 4 / 6, 2 / 6, 6 / 24, 2 / 3]
    )


def test_quality_scores_match_reference_quadratic_discriminant(spark, any_lookup):
    rng = np.random.default_rng(0)
    y = np.arange(300) % 3 > 0
    features = (
        5 + rng.normal(size=(300, quality.N_STATISTICS)) * np.where(y, 0.8, 1)[:, None]
    )
    df = local_table(
        spark, enumerate(features.tolist()), "doc_id long, statistics array<double>"
    )
    model = quality.QualityModel.fit(
        df, labels(spark, enumerate(map(int, y))), shrinkage=0.2
    )

    def weighted_density(samples):
        weight = 0.8 * len(samples) / (len(samples) + quality.N_STATISTICS)
        cov = weight * np.cov(samples.T, bias=True) + (1 - weight) * np.diag(
            features.var(axis=0)
        )
        centered = features - samples.mean(axis=0)
        mahalanobis_sq = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(cov), centered
        )
        return (
            (len(samples) + 1)
            * np.exp(-mahalanobis_sq / 2)
            / np.sqrt(np.linalg.det(cov))
        )

    expected = weighted_density(features[y]) / (
        weighted_density(features[y]) + weighted_density(features[~y])
    )
    actual = model.score(df, threshold=0.3).toPandas().sort_values("doc_id")
    assert actual.score.tolist() == pytest.approx(expected)
    assert actual.predicted.tolist() == (expected >= 0.3).tolist()


def test_quality_model_handles_edge_case_rows(spark):
    stats_df = quality.compute_document_statistics(documents(spark, EDGE_CASE_ROWS))
    labels_df = labels(spark, [(9007, 1), (9008, None), (None, 0)])
    model = quality.QualityModel.fit(stats_df, labels_df)
    scores = [row.score for row in model.score(stats_df).collect()]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in scores
    )


def test_quality_holdout_auc_and_accuracy(spark, sample_dir):
    holdout_pdf = held_out(
        queries.quality_scores(spark, sample_dir), sample_dir, "labels"
    )
    assert brute_force.roc_auc(holdout_pdf.quality, holdout_pdf.score) >= 0.95
    assert (holdout_pdf.predicted == holdout_pdf.quality).mean() >= 0.95


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.text("abc", max_size=40), st.text("abcd", max_size=40))
def test_suffix_automaton_phrase_count_matches_brute_force(reference, text):
    n_phrases, remaining = 0, text
    while remaining:
        match_len = max(
            size for size in range(len(remaining) + 1) if remaining[:size] in reference
        )
        n_phrases, remaining = n_phrases + 1, remaining[max(1, match_len) :]
    padded = np.array([*text.encode(), PADDING, PADDING], np.uint8)[:, None]
    assert PhraseCounter(SuffixAutomaton.of(reference.encode())).count(padded) == [
        n_phrases
    ]


def test_normalize_texts_lowercases_and_strips_non_letters():
    texts = ["Éa, 12 b́C".encode(), "́ 1".encode(), b"", b"a\xffb"]
    assert normalize_texts(texts) == ["éa b́c ".encode(), b"", b"", b"a b "]


def test_language_model_handles_edge_case_rows(spark):
    train_rows = [
        (1, generate_text(1, 500), "aa"),
        (2, generate_text(1, 500), "ab"),
        (3, "123", "cc"),
    ]
    train_rows += [
        (4, None, "dd"),
        *[(None, generate_text(2, 50, OTHER_SYLLABLES), "bb")] * 50,
    ]
    model = LanguageModel.fit(documents(spark, [*train_rows, *EDGE_CASE_ROWS]))
    assert [language.name for language in model.languages] == ["aa", "ab", "bb"]

    mixed_lang_row = (
        1,
        f"{generate_text(3, 3000)} {generate_text(3, 9000, OTHER_SYLLABLES)}",
        "aa",
    )
    result_df = model.predict(
        documents(spark, [*EDGE_CASE_ROWS[:4], *EDGE_CASE_ROWS[5:], mixed_lang_row])
    )
    expected = [*[(n, "und") for n in (9001, 9002, 9003, 9004, None)], (1, "bb")]
    expected += [(n, "aa") for n in (9006, 9007, 9007, 9008, 9008, None)]
    rows = result_df.collect()
    assert sort_rows(row[:2] for row in rows) == sort_rows(expected)
    scores = {"und": 0, "aa": 0.5, "bb": 1}
    assert [row.score for row in rows] == pytest.approx(
        [scores[row.lang_pred] for row in rows]
    )


def test_language_holdout_accuracy(spark, sample_dir):
    holdout_pdf = held_out(
        queries.document_languages(spark, sample_dir), sample_dir, "documents"
    )
    assert (
        holdout_pdf.lang_pred == holdout_pdf.lang
    ).mean() >= 0.98 and holdout_pdf.score.between(0, 1).all()


def test_chunking_does_not_change_results(spark, toxicity, monkeypatch):
    lines = [
        f"😀 {generate_toxic_text(n) if n % 7 == 0 else generate_text(n % 5, 60)}"
        for n in range(40)
    ]
    texts = ["Ba.", "\n".join(lines), "", "\n\n".join(lines[::-1]), INSULT]
    docs_df = documents(spark, list(enumerate(texts))).coalesce(1)

    def collect_results():
        dfs = toxicity.score(docs_df), quality.compute_document_statistics(docs_df)
        return [
            *map(DataFrame.collect, dfs),
            normalize_texts([text.encode() for text in texts]),
        ]

    expected = collect_results()
    monkeypatch.setattr(characters, "PASSAGE_CHARACTERS", 1000)
    assert (
        len(list(CharacterBatch.in_parts([texts[1].encode()]))) > 10
        and collect_results() == expected
    )


@pytest.mark.parametrize("unit", ["é", "word ", "Two words. ", "line\n"])
def test_character_batch_size_is_bounded(monkeypatch, unit):
    monkeypatch.setattr(characters, "PASSAGE_CHARACTERS", 64)
    batches = list(CharacterBatch.in_parts([(unit * 500).encode()]))
    assert max(len(batch.kinds) for batch in batches) <= 2 * 65
    assert (
        sum(batch.count(batch.kinds != characters.END) for batch in batches)
        == len(unit) * 500
    )


def test_fit_skips_texts_exceeding_max_bytes(spark):
    rows = [
        (n, f"{INSULT}. {generate_text(n, 400)}" if n < 10 else generate_text(n, 5))
        for n in range(30)
    ]
    docs_df = documents(spark, rows)
    labels_df = labels(spark, [(n, int(n < 10)) for n in range(30)])
    assert len(ToxicityModel.fit(docs_df, labels_df).terms) > 0
    assert len(ToxicityModel.fit(docs_df, labels_df, max_bytes=1000).terms) == 0


def test_save_and_load_preserves_scores(spark, toxicity, tmp_path):
    rows = [(n, generate_toxic_text(n), "aa") for n in range(9)] + [
        (9, generate_text(9, 50, OTHER_SYLLABLES), "bb")
    ]
    docs_df = documents(spark, rows)
    folder = Folder(spark, str(tmp_path))
    stats_df = quality.compute_document_statistics(docs_df)
    quality_model = quality.QualityModel.fit(
        stats_df, labels(spark, [(n, n % 2) for n in range(10)])
    )
    for model, score_fn, df in (
        (toxicity, ToxicityModel.score, docs_df),
        (quality_model, quality.QualityModel.score, stats_df),
        (LanguageModel.fit(docs_df), LanguageModel.predict, docs_df),
    ):
        model.save(folder)
        assert (
            score_fn(type(model).load(folder), df).collect()
            == score_fn(model, df).collect()
        )


def test_models_handle_empty_input(spark):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, [(1, "Some words.")])
    toxicity_model = ToxicityModel.fit(empty_df, labels(spark, []))
    language_model = LanguageModel.fit(empty_df)
    quality_model = quality.QualityModel.fit(
        quality.compute_document_statistics(empty_df), labels(spark, [])
    )
    assert toxicity_model.score(single_doc_df).first().score < 1e-6
    assert (
        quality_model.score(quality.compute_document_statistics(single_doc_df))
        .first()
        .score
        == 0.5
    )
    assert language_model.predict(single_doc_df).first().lang_pred == "und"
    assert (
        toxicity_model.score(empty_df).collect()
        == language_model.predict(empty_df).collect()
        == []
    )
    assert (
        quality_model.score(quality.compute_document_statistics(empty_df)).collect()
        == []
    )


@pytest.mark.parametrize(
    "query",
    [queries.toxicity_scores, queries.quality_scores, queries.document_languages],
)
def test_holdout_labels_do_not_leak_into_scores(spark, small_dir, tmp_path, query):
    docs_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    lang_col = F.when(queries.is_holdout(4, 2), "zz").otherwise(F.col("lang"))
    modified_df = docs_df.withColumns({"lang": lang_col, "source": F.lit("x")})
    modified_df.write.parquet(str(tmp_path / "documents.parquet"))
    flipped_labels = {
        name: F.when(queries.is_holdout(), 1 - F.col(name)).otherwise(F.col(name))
        for name in ("toxic", "quality")
    }
    labels_df = spark.read.parquet(f"{small_dir}/labels.parquet")
    labels_df.withColumns(flipped_labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    before, after = (
        dict(query(spark, data_dir).select("doc_id", "score").collect())
        for data_dir in (small_dir, str(tmp_path))
    )
    assert after == pytest.approx(before)
