"""Tests for spaced-seed decontamination against brute-force alignment of documents and items."""

import random
import re
from itertools import combinations

import pytest

from cardsift.llm import decontamination, queries
from cardsift.plans.staging import local_table
from tests.frames import physical_plan, read_pandas_table
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, sort_rows

BENCHMARK_WORDS = [f"wörd{n}" for n in range(20)]


def benchmark(spark, rows):
    return local_table(
        spark, [(*row, 0) for row in rows], "item_id long, text string, doc_id long"
    )


def replace_words(words, positions) -> str:
    return " ".join(
        "other" if pos in positions else word for pos, word in enumerate(words)
    )


def reference_has_overlap(text: str, item_text: str) -> bool:
    doc_words = dict(enumerate(text.split()))
    item_words = item_text.split()
    for shift in range(-len(item_words), len(doc_words)):
        matches = [
            doc_words.get(shift + pos) == word for pos, word in enumerate(item_words)
        ]
        if any(
            sum(matches[i : i + 13]) >= min(11, len(matches))
            for i in range(len(matches))
        ):
            return True
    return False


def test_overlap_allows_two_substitutions_but_not_three(spark):
    patterns = [*combinations(range(13), 2), *combinations(range(13), 3)]
    docs_df = documents(
        spark,
        list(
            enumerate(
                replace_words(BENCHMARK_WORDS[4:17], positions)
                for positions in patterns
            )
        ),
    )
    overlaps = decontamination.find_overlaps(
        docs_df, benchmark(spark, [(1, " ".join(BENCHMARK_WORDS))])
    ).collect()
    assert sorted(row.doc_id for row in overlaps) == list(range(78))
    assert {(row.item_start - row.start, row.similarity) for row in overlaps} == {
        (4, 11 / 13)
    }


@pytest.mark.parametrize("stretch_words", [3, 512])
def test_overlaps_match_brute_force_on_two_word_vocabulary(
    spark, any_lookup, monkeypatch, stretch_words
):
    monkeypatch.setattr(decontamination, "STRETCH_WORDS", stretch_words)
    rng = random.Random(0)
    texts = [(n, " ".join(rng.choices("ab", k=rng.randint(1, 25)))) for n in range(160)]
    items = [(n, " ".join(rng.choices("ab", k=n))) for n in (5, 8, 11, 12, 13, 20)]
    overlaps_df = decontamination.find_overlaps(
        documents(spark, texts), benchmark(spark, items)
    )
    expected = {
        (n, m)
        for n, text in texts
        for m, item in items
        if reference_has_overlap(text, item)
    }
    assert {(row.doc_id, row.item_id) for row in overlaps_df.collect()} == expected
    assert 40 < len(expected) < 240
    filtered_df = decontamination.drop_contaminated(
        documents(spark, texts), benchmark(spark, items)
    )
    assert {row.doc_id for row in filtered_df.collect()} == set(range(160)) - {
        n for n, _ in expected
    }


def test_handles_long_text_without_whole_stage_codegen(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.wholeStage", "false")
    docs_df = documents(
        session, [(1, " ".join([LONG_TEXT, *BENCHMARK_WORDS, LONG_TEXT]))]
    )
    overlaps_df = decontamination.find_overlaps(
        docs_df, benchmark(session, [(7, " ".join(BENCHMARK_WORDS))])
    )
    assert overlaps_df.collect() == [(1, 7, 100_000, 100_020, 0, 1.0)]


def test_report_and_filter_handle_edge_case_rows(spark):
    passage = " ".join(BENCHMARK_WORDS)
    contaminated_rows = [
        (1, f"{LONG_TEXT} {passage}"),
        (None, ",\n".join(BENCHMARK_WORDS).upper()),
    ]
    contaminated_rows += [(9008, passage)] * 2
    docs_df = documents(spark, [*EDGE_CASE_ROWS, *contaminated_rows])
    items_df = benchmark(
        spark, [(1, passage), (1, passage), (None, passage), (2, None), (3, "123")]
    )
    report = decontamination.contamination_report(docs_df, items_df).collect()
    expected = [(doc_id, False, 0, 0, 0.0) for doc_id, _ in EDGE_CASE_ROWS]
    expected += [(doc_id, True, 2, 20, 1.0) for doc_id, _ in contaminated_rows]
    assert sort_rows(report) == sort_rows(expected)
    filtered_rows = decontamination.drop_contaminated(docs_df, items_df).collect()
    assert sort_rows(filtered_rows) == sort_rows(
        documents(spark, EDGE_CASE_ROWS).collect()
    )


def test_empty_input_reports_no_contamination(spark):
    rows = [(1, " ".join(BENCHMARK_WORDS))]
    for doc_rows, item_rows in (([], rows), (rows, [])):
        input_dfs = documents(spark, doc_rows), benchmark(spark, item_rows)
        report_df = decontamination.contamination_report(*input_dfs)
        assert [row.contaminated for row in report_df.collect()] == [False] * len(
            doc_rows
        )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        decontamination.SpacedSeeds(masks=("11111",))


def test_detects_sample_corpus_contamination_without_python_udfs(
    spark, sample_dir, stored_plans, capsys
):
    result_df = queries.benchmark_contamination(spark, sample_dir)
    plans = "".join(stored_plans) + physical_plan(result_df, capsys)
    assert stored_plans and not re.search("Python|Arrow|Pandas", plans)

    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = read_pandas_table(sample_dir, "benchmark").text.map(normalize)
    texts = (
        read_pandas_table(sample_dir, "documents")
        .set_index("doc_id")
        .text.map(normalize)
    )
    expected = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    assert (
        {row.doc_id for row in result_df.collect() if row.contaminated}
        == expected
        != set()
    )
