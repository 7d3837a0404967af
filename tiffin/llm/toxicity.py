"""Toxicity scores from the clauses that a weighted finite-state grammar matches.

An abusive word counts by its weight in the lexicon times that of its reading in the clause, so an insult aimed at the
reader counts double and a denied or quoted one hardly at all. Labels supply the lexicon, in any language, and the curve
from a document's total to a probability. The grammar's own weights are fixed.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tiffin.llm.batches import map_chunks, to_list, with_computed_columns
from tiffin.llm.columns import null_to_empty
from tiffin.llm.corpus import sample_labelled_documents
from tiffin.llm.fitting import minimize, sigmoid
from tiffin.llm.toxic_grammar import (
    BREAK,
    COMMON_INSULTS,
    HARM,
    NOT,
    SLUR,
    WORD,
    WORD_CLASSES,
    get_abuse_grammar,
    is_abuse_label,
)
from tiffin.plans.joins import skew_join
from tiffin.sources.scratch import materialize

# A lexicon entry is a word, or a stem of one of these lengths followed by `*`, which covers its inflections.
STEM_LENGTHS = (5, 7)
THREAT_WEIGHT = 3.0
# An entry is learned if at least so many toxic examples hold it, at these odds against clean ones.
LEAST_EXAMPLES, LEAST_ODDS = 3, 2.5
# Of the blame for the toxic examples that hold it, an entry must earn this share, or it only keeps bad company.
MIN_ATTRIBUTION = 0.04

# A common insult starts as if so many toxic examples held it.
_COMMON_INSULT_PRIOR = 7
# The curve before any labels: log-odds from 1, the logarithm of the evidence and that of the length.
_DEFAULT_COEFFICIENTS = (-4.0, 4.0, 0.0)

_WORD = re.compile(r"[^\W\d_]+")
_TOKEN = re.compile(r"""(?<=n)['’]t\b|[^\W\d_]+|["“”„«»,:;]""")
_SENTENCE_END = re.compile(r"""[.!?\n]+["”“»]?(?!\w)|\n""")
_CLAUSES_SCHEMA = (
    "array<struct<start: long, end: long, reading: string, weight: double>>"
)


def _default_lexicon() -> dict[str, float]:
    return dict.fromkeys(COMMON_INSULTS, math.log(_COMMON_INSULT_PRIOR + 1))


@dataclass(frozen=True)
class ToxicityModel:
    """Without arguments, a model that knows only the common insults."""

    lexicon: dict[str, float] = field(default_factory=_default_lexicon)
    curve: tuple[float, ...] = _DEFAULT_COEFFICIENTS


class Match(NamedTuple):
    """An abusive word: the span of its clause, its reading and factor there, and its entry unless it is a threat."""

    clause: tuple[int, int]
    reading: str
    factor: float
    entry: str | None


class ClauseMatcher:
    """Runs the grammar on the sentences in which an automaton finds the start of an abusive word."""

    def __init__(self, lexicon: dict[str, float]):
        self._lexicon = lexicon
        self._grammar = get_abuse_grammar()
        self._triggers = ahocorasick.Automaton()
        for entry in sorted(
            [*lexicon, *(word for word, kind in WORD_CLASSES.items() if kind == HARM)]
        ):
            self._triggers.add_word(
                entry.rstrip("*"), (len(entry.rstrip("*")), entry.endswith("*"))
            )
        self._triggers.make_automaton()

    def weight(self, match: Match) -> float:
        return match.factor * (
            self._lexicon[match.entry] if match.entry else THREAT_WEIGHT
        )

    def matches(self, text: str) -> Iterator[Match]:
        # The dotted capital I is the one character that lower-casing would turn into two.
        text = text.replace("İ", "I").lower()
        found = [
            end
            for end, (length, is_stem) in self._triggers.iter(text)
            if not (end >= length and text[end - length].isalpha())
            and (is_stem or not text[end + 1 : end + 2].isalpha())
        ]
        if found:
            bounds = [
                0,
                *(end.end() for end in _SENTENCE_END.finditer(text)),
                len(text),
            ]
            for sentence in sorted({bisect_right(bounds, at) for at in found}):
                yield from self._in_sentence(
                    list(_TOKEN.finditer(text, bounds[sentence - 1], bounds[sentence]))
                )

    def _in_sentence(self, tokens: list[re.Match]) -> Iterator[Match]:
        words = [self._classify(token[0]) for token in tokens]
        path = self._grammar.best_path(kind for kind, _ in words)
        for _, clause in groupby(range(len(words)), lambda at: words[at][0] == BREAK):
            places = list(clause)
            span = tokens[places[0]].start(), tokens[places[-1]].end()
            for at in places:
                if is_abuse_label(path[at].output):
                    yield Match(span, path[at].output, path[at].weight, words[at][1])

    def _classify(self, word: str) -> tuple[str, str | None]:
        if word in WORD_CLASSES or word[0] in "'’":
            return WORD_CLASSES.get(word, NOT), None
        entry = max(
            filter(self._lexicon.__contains__, _word_entries(word)),
            key=self._lexicon.get,
            default=None,
        )
        return (SLUR if entry else WORD), entry


def _word_entries(word: str) -> list[str]:
    return [
        word,
        *(f"{word[:length]}*" for length in STEM_LENGTHS if len(word) > length),
    ]


def _extract_entries(text: str) -> set[str]:
    words = set(_WORD.findall(text.replace("İ", "I").lower())).difference(WORD_CLASSES)
    return {entry for word in words for entry in _word_entries(word)}


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the `score` of the whole `text`, from 0 to 1, and the `clauses` behind it.

    A clause has its span in code points, its heaviest reading and its total weight. A null or empty text has none,
    and scores like any text without. Repeated rows stay, and columns of the added names are replaced.
    """

    def score(chunks: Iterator[pa.Array]) -> Iterator[tuple]:
        matcher = ClauseMatcher(model.lexicon)

        def clauses_of(text: str) -> Iterator[tuple]:
            for span, group in groupby(matcher.matches(text), attrgetter("clause")):
                matches = list(group)
                yield *span, max(matches, key=matcher.weight).reading, sum(
                    map(matcher.weight, matches)
                )

        for texts in map(to_list, chunks):
            clauses = [list(clauses_of(text)) for text in texts]
            evidence = [sum(clause[-1] for clause in found) for found in clauses]
            yield sigmoid(
                _build_features(evidence, list(map(len, texts))) @ model.curve
            ), clauses

    return with_computed_columns(
        documents,
        null_to_empty("text"),
        f"score double, clauses {_CLAUSES_SCHEMA}",
        score,
    )


def _build_features(evidence: Sequence[float], n_chars: Sequence[int]) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(evidence)), np.log1p(evidence), np.log1p(np.divide(n_chars, 1000))]
    )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Learn the insults and the curve from at most `max_examples` documents labelled 0 or 1.

    Copies of a text under one label are one example. Every entry that qualifies is weighed, in tables; only those that
    earn their blame are gathered, with their matches in each example. Without labels the model is the default one.
    """
    sample = sample_labelled_documents(
        documents, labels.filter(F.col(label).isin(0, 1)), label, max_examples
    )
    sample = materialize(
        sample.groupBy("text", "label").agg(F.min("doc_id").alias("doc_id")),
        "toxicity_examples",
    )
    candidates, clean_worth = _find_candidate_entries(sample)
    blame = _compute_attribution(
        _match_candidates(sample.filter("label = 1"), candidates, clean_worth)
    )
    # The margin keeps the order in which shares were added up from deciding a tie.
    earned = F.col("blame") >= MIN_ATTRIBUTION * F.col("toxic") - 1e-9
    kept = candidates.join(blame, "entry", "left").filter(
        F.col("entry").isin(COMMON_INSULTS) | earned
    )
    learned = {
        entry: (toxic, clean)
        for entry, toxic, clean in sorted(kept.drop("blame").collect())
    }
    tally = _EntryCounts(dict.fromkeys(COMMON_INSULTS, (0, 0)) | learned, clean_worth)
    lexicon = tally.lexicon()
    return ToxicityModel(
        lexicon, _fit_logistic_regression(_match_examples(sample, lexicon), tally)
    )


@dataclass(frozen=True)
class _EntryCounts:
    """Per entry, the toxic and the clean examples that hold it. Where clean ones are scarce, each counts for more."""

    counts: dict[str, tuple[int, int]]
    clean_worth: float

    def weight(self, entry: str, without_label: int | None = None) -> float:
        """The log-odds that a text with this entry is toxic, or 0; if asked, as if one such example were not there."""
        toxic, clean = self.counts[entry]
        toxic += _COMMON_INSULT_PRIOR * (entry in COMMON_INSULTS) - (without_label == 1)
        odds = (toxic + 1) / (
            max(clean - (without_label == 0), 0) * self.clean_worth + 1
        )
        return math.log(odds) if toxic >= LEAST_EXAMPLES and odds >= LEAST_ODDS else 0.0

    def lexicon(self) -> dict[str, float]:
        return {
            entry: weight for entry in self.counts if (weight := self.weight(entry)) > 0
        }


def _find_candidate_entries(sample: DataFrame) -> tuple[DataFrame, float]:
    """`(entry, toxic, clean)` for every common or telling entry, and what one clean example counts for."""

    def count_entries(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks:
            holders = Counter(), Counter()
            for text, label in zip(to_list(chunk["text"]), chunk["label"].to_pylist()):
                holders[label].update(_extract_entries(text))
            for label, counter in enumerate(holders):
                if counter:
                    held = np.fromiter(counter.values(), np.int64)
                    yield pa.record_batch(
                        {
                            "entry": list(counter),
                            "toxic": held * label,
                            "clean": held * (1 - label),
                        }
                    )

    n_toxic, n_clean = sample.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    # Keeps the odds of a word that every text holds far below `LEAST_ODDS`, however the labels are balanced.
    clean_worth = max(4 * n_toxic / max(n_clean, 1), 1.0)
    partial = map_chunks(
        sample.select("text", "label"),
        count_entries,
        "entry string, toxic long, clean long",
    )
    counts = partial.groupBy("entry").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    is_common = F.col("entry").isin(COMMON_INSULTS)
    odds = (F.col("toxic") + 1) / (F.col("clean") * clean_worth + 1)
    telling = (
        (F.col("toxic") >= LEAST_EXAMPLES) & (odds >= LEAST_ODDS) & F.lit(n_clean > 0)
    )
    return (
        materialize(counts.filter(is_common | telling), "toxicity_candidates"),
        clean_worth,
    )


def _match_candidates(
    examples: DataFrame, candidates: DataFrame, clean_worth: float
) -> DataFrame:
    """`(doc_id, entry)` for the candidates that match in each example; threats are under the empty entry.

    An example is matched against just the candidates that it holds, so no task needs them all.
    """

    def list_entries(chunks: Iterator[pa.Array]) -> Iterator[tuple]:
        return (
            ([list(_extract_entries(text)) for text in to_list(texts)],)
            for texts in chunks
        )

    def match(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def entries_of(text: str, held: list[dict] | None) -> list[str]:
            tally = _EntryCounts(
                {each["entry"]: (each["toxic"], each["clean"]) for each in held or ()},
                clean_worth,
            )
            return list(
                {
                    found.entry or ""
                    for found in ClauseMatcher(tally.lexicon()).matches(text)
                }
            )

        for chunk in chunks:
            entries = list(
                map(entries_of, to_list(chunk["text"]), chunk["held"].to_pylist())
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "entries": pa.array(entries, pa.list_(pa.string())),
                }
            )

    listed = with_computed_columns(
        examples, F.col("text"), "entries array<string>", list_entries
    )
    held = skew_join(
        listed.selectExpr("doc_id", "explode(entries) as entry"),
        candidates,
        "entry",
        "inner",
    )
    held = held.groupBy("doc_id").agg(
        F.collect_list(F.struct("entry", "toxic", "clean")).alias("held")
    )
    schema = f"doc_id {dict(examples.dtypes)['doc_id']}, entries array<string>"
    matched = map_chunks(examples.join(held, "doc_id", "left"), match, schema)
    return materialize(
        matched.selectExpr("doc_id", "explode(entries) as entry"), "toxicity_suspects"
    )


def _match_examples(sample: DataFrame, lexicon: dict[str, float]) -> list[Row]:
    """Per example its `label`, `n_chars` and the sum of `factors` by entry; threats are under the empty entry."""

    def match(chunks: Iterator[pa.Array]) -> Iterator[tuple]:
        matcher = ClauseMatcher(lexicon)

        def factors_of(text: str) -> list[tuple]:
            factors = Counter()
            for found in matcher.matches(text):
                factors[found.entry or ""] += found.factor
            return list(factors.items())

        return ((list(map(factors_of, to_list(texts))),) for texts in chunks)

    matched = with_computed_columns(
        sample, F.col("text"), "factors map<string, double>", match
    )
    rows = matched.selectExpr(
        "doc_id", "label", "length(text) as n_chars", "factors"
    ).collect()
    return sorted(rows, key=attrgetter("doc_id"))


def _compute_attribution(suspects: DataFrame, passes: int = 3) -> DataFrame:
    """`(entry, blame)`: each example shared out among its entries, in proportion to what they earned the pass before.

    Near copies of a toxic text make all its rare words look toxic. They occur only together and beside real insults,
    and so end up with next to nothing.
    """
    earlier = suspects.withColumn("blame", F.lit(1.0))
    for _ in range(passes):
        shares = earlier.selectExpr(
            "entry", "blame / sum(blame) over (partition by doc_id) as share"
        )
        blame = shares.groupBy("entry").agg(F.sum("share").alias("blame"))
        earlier = skew_join(suspects, blame, "entry", "inner")
    return blame


def _fit_logistic_regression(
    examples: list[Row], tally: _EntryCounts
) -> tuple[float, ...]:
    """Logistic regression, drawn towards the default. Each example is weighed by a lexicon that has not seen it."""

    def evidence(example: Row) -> float:
        weights = (
            tally.weight(entry, example.label) if entry else THREAT_WEIGHT
            for entry in example.factors
        )
        return math.fsum(
            weight * factor for weight, factor in zip(weights, example.factors.values())
        )

    inputs = _build_features(
        list(map(evidence, examples)), [example.n_chars for example in examples]
    )
    labels = np.array([example.label for example in examples])
    default = np.array(_DEFAULT_COEFFICIENTS)

    def objective(curve: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds, moved = inputs @ curve, curve - default
        loss = np.logaddexp(0, log_odds).sum() - labels @ log_odds + moved @ moved / 2
        return loss, inputs.T @ (sigmoid(log_odds) - labels) + moved

    return tuple(minimize(objective, default).tolist())
