"""Test toxicity classification on held-out texts and threshold calibration. Insults are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_rows, make_df, collect_dicts, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, random_text
from tickloom.llm.text_cnn import CnnSettings, TextCnn
from tickloom.llm.toxicity import calibrate_thresholds, flag_toxicity

INSULTS = {"en": ["dolt", "Nitwit!"], "de": ["Trottel", "„TÖLPEL“"], None: ["zorgle"]}
LABELS_SCHEMA = "doc_id long, toxic int"
FAST_SETTINGS = CnnSettings(steps=300)


def make_text_with_words(seed: int, words: list[str], size: int = 60) -> str:
    rng = random.Random(seed)
    tokens = random_text(seed, size).split()
    for word in words:
        tokens.insert(rng.randrange(len(tokens) + 1), word)
    return " ".join(tokens)


def test_classifier_generalizes_to_unlabelled_texts(spark):
    rows = []
    for doc_id in range(100, 1_300):
        language = list(INSULTS)[doc_id % 3]
        insults = random.Random(doc_id).choices(INSULTS[language], k=2) * (
            doc_id % 5 == 0
        )
        rows.append((doc_id, make_text_with_words(doc_id, insults), language))
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(100, 900)]
    labels += [(None, 1), (4, None), (100, 0), (1, 0), (5_000, 1)]
    toxic_suffix_row = (1_300, f"{random_text(1, 50_000)} dolt nitwit", "unlabelled")
    docs_df = make_documents_df(spark, [*rows, toxic_suffix_row, *EDGE_CASE_ROWS])
    scored_rows = collect_dicts(
        flag_toxicity(
            docs_df,
            make_df(spark, labels, LABELS_SCHEMA),
            0.61,
            2,
            settings=FAST_SETTINGS,
        )
    )
    assert len(scored_rows) == docs_df.count()
    assert {row["lang"] for row in scored_rows if row["threshold"] == 0.61} == {
        "unlabelled"
    }
    for row in scored_rows:
        is_toxic = (row["doc_id"] or 0) >= 100 and row["doc_id"] % 5 == 0
        assert (
            0 <= row["score"] <= 1
            and (row["score"] >= 0.7) == row["flagged"] == is_toxic
        )


def test_wider_filters_learn_word_order():
    labels = np.arange(1_200) % 2
    phrases = ["shut up", "up shut"]
    texts = pa.array(
        [make_text_with_words(n, [phrases[label]], 6) for n, label in enumerate(labels)]
    )
    accuracy = {}
    for widths in [(1,), (1, 2, 3)]:
        classifier = TextCnn(CnnSettings(widths=widths, steps=600))
        classifier.fit(texts[:1_000], labels[:1_000], odds=1.0)
        accuracy[widths] = np.mean(
            (classifier.score(texts[1_000:]) > 0.5) == labels[1_000:]
        )
    assert accuracy[1,] < 0.65 and accuracy[1, 2, 3] > 0.95


def test_thresholds_are_calibrated_per_language(spark):
    rows = [
        ("en", 0.1, False),
        ("en", 0.199, False),
        ("en", 0.4, True),
        ("en", 1.0, True),
    ]
    rows += [
        ("de", 0.5, False),
        ("de", 0.699, False),
        ("de", 0.9, True),
        ("de", 0.9, True),
    ]
    rows += [("fr", 0.1, False), ("fr", 0.2, False), ("fr", 0.9, True)]
    scored_df = make_df(spark, rows, "lang string, score double, toxic boolean")
    assert_rows(
        calibrate_thresholds(scored_df, "lang", 2), [("en", 0.3), ("de", 0.8)], 1e-9
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_flags_nothing_without_labels(spark, rows):
    scored_df = flag_toxicity(
        make_documents_df(spark, rows), make_df(spark, [], LABELS_SCHEMA)
    )
    assert collect_rows(scored_df.select("flagged")) == [(False,)] * len(rows)
