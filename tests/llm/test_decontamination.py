"""Tests for benchmark decontamination. All questions are synthetic."""

import re

import pytest

from tests.helpers import assert_rows, make_df, get_query_plan, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, WORDS, make_documents_df, random_text
from tickloom.llm.decontamination import (
    ContaminationRules,
    drop_contaminated,
    flag_contamination,
)

QUESTION_TEMPLATE = (
    "{} walks {} to the market and buys {} apples. Then {} gives {} of them to {}."
    " How many apples does {} have left when {} goes home?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", "3 km", 12, "Alice", 5, "Bob", "Alice", "Bob"
)
PASSAGE = random_text(1_000, 40)
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, PASSAGE),
    (3, "Which gas do plants breathe out?"),
    (4, "One"),
    (5, None),
    (6, ORIGINAL_QUESTION),
    (None, "Add up 1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16"),
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return make_df(spark, items, "item_id long, text string")


@pytest.mark.parametrize("filter_words", [2**20, 1])
def test_flags_only_copies_and_consistent_variants(spark, filter_words):
    contaminated_cases = {
        20: (ORIGINAL_QUESTION, 1, False),
        21: (ORIGINAL_QUESTION.upper().replace(" ", "$% ,\n"), 1, False),
        22: (ORIGINAL_QUESTION.title(), 1, False),
        23: (
            QUESTION_TEMPLATE.format(
                "Zoë", "2.5 €", "nine", "Zoë", 4, "Tom", "Zoë", "Tom"
            ),
            1,
            True,
        ),
        27: (
            QUESTION_TEMPLATE.format("Al", "1 mile", 7, "Al", 2, "Jo", "Al", "Jo"),
            1,
            True,
        ),
        24: (" ".join(PASSAGE.split()[5:18]), 2, False),
        25: ("which gas do plants breathe out", 3, False),
        26: (BENCHMARK_ITEMS[-1][1], None, False),
    }
    clean_texts = {
        30: QUESTION_TEMPLATE.format(
            "Ann", "2 miles", 9, "Eve", 4, "Tom", "Sue", "Max"
        ),
        31: " ".join(PASSAGE.split()[5:17]),
        32: "Which gas do plants breathe in?",
        33: "Add up " + " ".join(map(str, range(40, 60))),
    }
    texts = {**{n: case[0] for n, case in contaminated_cases.items()}, **clean_texts}
    rows = [
        (n, f"{random_text(n, 30)} {text} {random_text(-n - 99, 30)}")
        for n, text in texts.items()
    ]
    docs = make_documents_df(spark, [*rows, *EDGE_CASE_ROWS])
    flagged_df = flag_contamination(
        docs, make_benchmark_df(spark), ContaminationRules(filter_words=filter_words)
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_query_plan(flagged_df)
    )
    expected = [(n, True, *case[1:]) for n, case in contaminated_cases.items()]
    expected += [
        (n, False, None, None)
        for n in [*clean_texts, *(row[0] for row in EDGE_CASE_ROWS)]
    ]
    assert_rows(
        flagged_df.select("doc_id", "contaminated", "item_id", "reparameterised"),
        expected,
    )


def test_question_variants_count_as_one_item(spark):
    def make_variant(name: str, num_apples: int, final_name: str = "Bob") -> str:
        return QUESTION_TEMPLATE.format(
            name, "3 km", num_apples, name, 5, "Bob", name, final_name
        )

    names = [word.title() for word in WORDS[:300]]
    items = [(n, make_variant(name, 100 + n)) for n, name in enumerate(names)]
    items += [(None, make_variant("Eve", 9)), (900, random_text(900, 20_000))]
    rows = [
        *items[:300],
        (300, items[7][1].lower()),
        (301, make_variant("Zoë", 8)),
        items[-1],
    ]
    flagged_df = flag_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    expected = [*((n, 1, 0, n > 0) for n in range(302)), (900, 1, 900, False)]
    assert_rows(
        flagged_df.select("doc_id", "n_items", "item_id", "reparameterised"), expected
    )

    different_role_items = [
        items[0],
        (1, make_variant(names[0], 100, final_name="Max")),
    ]
    flagged_df = flag_contamination(
        make_documents_df(spark, rows[:1]),
        make_benchmark_df(spark, different_role_items),
    )
    assert collect_rows(flagged_df.select("n_items")) == [(2,)]


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    clean_rows = [(1, random_text(1, 30)), (1, random_text(1, 30)), (None, None)]
    docs = make_documents_df(
        spark, [*clean_rows, (1, ORIGINAL_QUESTION), (None, PASSAGE), (None, PASSAGE)]
    )
    assert_rows(
        drop_contaminated(docs, make_benchmark_df(spark)),
        make_documents_df(spark, clean_rows),
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        collect_rows(
            flag_contamination(make_documents_df(spark, []), make_benchmark_df(spark))
        )
        == []
    )
    flagged_df = flag_contamination(
        make_documents_df(spark, [(1, ORIGINAL_QUESTION)]), make_benchmark_df(spark, [])
    )
    assert collect_rows(flagged_df.select("doc_id", "contaminated", "n_items")) == [
        (1, False, 0)
    ]
