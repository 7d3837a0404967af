"""Test context-aware clause classification and lexicon learning from labels. All abusive text is synthetic."""

from itertools import product

import pytest

from tests.llm.brute_force import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    collect_by_id,
    make_documents_df,
    generate_text,
)
from tiffin.llm import jobs
from tiffin.llm.corpus import read_table
from tiffin.llm.toxic_grammar import CLASSES, get_abuse_grammar
from tiffin.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tiffin.llm.transducers import Arc, Transducer

TOXICITY_CASES = {
    "You are an idiot.": (["aimed insult"], True),
    "No, you absolute moron!": (["aimed insult"], True),
    "What an idiot": (["insult"], True),
    "I'm going to hurt you": (["aimed threat"], True),
    "Ich werde dich töten": (["aimed threat"], True),
    "You're not an idiot.": (["negated aimed insult"], False),
    "I don't think you are stupid": (["negated aimed insult"], False),
    "I will never hurt you": (["negated aimed threat"], False),
    "Sam called me a moron": (["reported insult"], False),
    'The note read: "you idiot!" That was all.': (["reported aimed insult"], False),
    "I will kill the process": (["threat"], False),
    "You are not stupid, but you are a jerk": (
        ["negated aimed insult", "aimed insult"],
        True,
    ),
    "Skills in an idiotypic assay hurt nobody": ([], False),
}


def test_classification_depends_on_context(spark):
    scored_df = score_toxicity(
        make_documents_df(spark, list(enumerate(TOXICITY_CASES))), ToxicityModel()
    )
    actual = collect_by_id(scored_df, "text", "clauses", "score")
    assert {
        text: ([c.reading for c in clauses], score >= 0.5)
        for text, clauses, score in actual.values()
    } == TOXICITY_CASES


def test_transducer_composition_matches_sequential_application():
    def mark_repeats(state, symbol):
        yield Arc(
            "x" if symbol == state else symbol, symbol, 2.0 if symbol == state else 1.0
        )

    def alternate_case(state, symbol):
        yield Arc(
            symbol.upper() if state else symbol,
            not state,
            3.0 if symbol == "x" else 1.0,
        )

    first = Transducer.of(mark_repeats, "ab", "", lambda _: True)
    second = Transducer.of(alternate_case, "abx", False, lambda _: True)
    for word in product("ab", repeat=4):
        first_path = first.best_path(word)
        second_path = second.best_path(arc.output for arc in first_path)
        expected = [
            (b.output, a.weight * b.weight) for a, b in zip(first_path, second_path)
        ]
        assert [
            (arc.output, arc.weight) for arc in first.then(second).best_path(word)
        ] == expected


def test_grammar_accepts_every_class_sequence():
    grammar = get_abuse_grammar()
    assert all(
        len(grammar.best_path(sentence)) == 4 for sentence in product(CLASSES, repeat=4)
    )


def test_held_out_accuracy(spark, sample_dir):
    scored_df = jobs.toxicity_scores(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        scored_df.filter("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] >= 0.5 and positive_rate_by_label[0] == 0


def test_learns_new_insults_without_overfitting_to_duplicates(spark):
    toxic_texts = [
        f"{generate_text(n, 30)} blorgul{ending}"
        for n, ending in enumerate("abcdefghij" * 2)
    ]
    duplicates = [f"{generate_text(99, 80)} blorgula"] * 15
    rows = list(
        enumerate(
            toxic_texts + duplicates + [generate_text(n, 30) for n in range(100, 400)]
        )
    )
    labels = [(n, int(n < 35)) for n, _ in rows] + [(0, None), (None, 1)]
    model = fit_toxicity_model(
        make_documents_df(spark, rows),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )
    scores = collect_by_id(
        score_toxicity(
            make_documents_df(
                spark, [(1, "such a blorgulz"), (2, generate_text(99, 80))]
            ),
            model,
        ),
        "score",
    )
    assert scores[1] > 0.5 > scores[2]


def fit_test_model(spark, toxic_texts):
    rows = list(
        enumerate(toxic_texts + [generate_text(n, 30) for n in range(100, 400)])
    )
    labels_df = spark.createDataFrame(
        [(n, int(n < len(toxic_texts))) for n, _ in rows], "doc_id long, toxic int"
    )
    return fit_toxicity_model(make_documents_df(spark, rows), labels_df)


@pytest.mark.parametrize("ending", ["", " {}"], ids=["exact", "near"])
def test_learns_rare_insult_despite_large_duplicated_vocabulary(spark, ending):
    source_texts = [
        " ".join(prefix + word for word in generate_text(50, 1500).split())
        for prefix in "cfgpvz"
    ]
    assert len({word for text in source_texts for word in text.split()}) > 4000
    duplicates = [
        f"{text}, you idiot{ending.format(n)}"
        for text in source_texts
        for n in range(10)
    ]
    model = fit_test_model(
        spark, duplicates + [f"{generate_text(n, 30)} blorgul" for n in range(6)]
    )
    scored_df = score_toxicity(
        make_documents_df(spark, [(1, "you blorgul"), (2, source_texts[0])]), model
    )
    assert collect_by_id(scored_df, "clauses.reading") == {1: ["aimed insult"], 2: []}
    scores = collect_by_id(scored_df, "score")
    assert scores[1] > 0.5 > scores[2]


def test_training_deduplicates_texts(spark):
    toxic_texts = [f"{generate_text(n, 30)} blorgul" for n in range(6)] + [
        "lovely pumpkin, you idiot"
    ]
    assert fit_test_model(spark, toxic_texts + toxic_texts[-1:] * 30) == fit_test_model(
        spark, toxic_texts
    )


def test_handles_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (9, f"İ {VERY_LONG_TEXT}. Well, you idiot")]
    actual = score_toxicity(
        make_documents_df(spark, rows, "score", "clauses"), ToxicityModel()
    ).collect()
    assert len(actual) == len(rows) and all(
        0 < row.score < 0.5 and not row.clauses for row in actual if row.doc_id != 9
    )
    assert [
        row.text[clause.start : clause.end] for row in actual for clause in row.clauses
    ] == ["you idiot"]


def test_empty_training_data_returns_default_model(spark):
    model = fit_toxicity_model(
        make_documents_df(spark, []),
        spark.createDataFrame([], "doc_id long, toxic int"),
    )
    assert (
        model == ToxicityModel()
        and score_toxicity(make_documents_df(spark, []), model).isEmpty()
    )
