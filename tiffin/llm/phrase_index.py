"""A positional inverted index stored as Parquet, with join-based phrase and proximity search.

Like the source corpus, the index is partitioned by document, so building it needs no shuffle and frequent terms cause
no task skew. Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased. Positions are
zero-based word offsets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.columns import lower_ascii, null_to_empty
from tiffin.plans.joins import broadcast_if_small
from tiffin.sources.scratch import materialize

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Sentinel term with one posting per document, positioned just after the last word.
_END_MARKER = ""


def _extract_raw_words(text: Column | str) -> Column:
    return F.regexp_extract_all(null_to_empty(text), F.lit(_WORD_PATTERN), 0)


def tokenize_words(text: Column | str) -> Column:
    return F.transform(_extract_raw_words(text), lower_ascii)


@dataclass(frozen=True)
class PhraseIndex:
    """A positional inverted index whose `postings` have the schema `(term, doc_id, position)`."""

    postings: DataFrame

    def lengths(self) -> DataFrame:
        """Return `(doc_id, n_words)` for every document."""
        return (
            self.postings.filter(F.col("term") == _END_MARKER)
            .groupBy("doc_id")
            .agg(F.max("position").alias("n_words"))
        )


def build_index(
    documents: DataFrame, index_dir: str, terms: DataFrame | None = None
) -> PhraseIndex:
    """Index the full `text` of each document and write the postings to `index_dir`, which must not already exist.

    If `terms` is given, only the values in its `term` column are indexed. Null text is treated as empty. Rows with a
    null `doc_id` cannot be referenced and are dropped, and rows with the same ID are treated as one document. Other
    columns are ignored.
    """
    words = F.posexplode_outer(
        F.concat(_extract_raw_words("text"), F.array(F.lit(_END_MARKER)))
    ).alias("position", "word")
    postings = documents.filter("doc_id is not null").select("doc_id", words)
    postings = postings.select(
        lower_ascii(null_to_empty("word")).alias("term"), "doc_id", "position"
    )
    if terms is not None:
        vocabulary = (
            terms.select("term")
            .union(documents.sparkSession.range(1).select(F.lit(_END_MARKER)))
            .distinct()
        )
        postings = postings.join(
            broadcast_if_small(materialize(vocabulary, "terms")), "term", "left_semi"
        )
    postings.write.parquet(index_dir, compression="zstd")
    return open_index(documents.sparkSession, index_dir)


def open_index(spark: SparkSession, index_dir: str) -> PhraseIndex:
    return PhraseIndex(spark.read.parquet(index_dir))


def find_phrases(index: PhraseIndex, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Return `(phrase, doc_id, first, last, exact)` for every occurrence of each space-separated `phrase`.

    An occurrence is anchored at the phrase's rarest term, and every other term may be up to `slop` positions from its
    expected position. It is `exact` if no slop is needed. `first` and `last` are its start and end positions.

    Only the posting lists of each phrase's two rarest terms are fully intersected. The other terms, however frequent,
    are then looked up at the few remaining candidate positions.
    """
    postings = index.postings
    shift_expr = f"explode(sequence(-{slop}, {slop})) as shift"
    phrase_plans = materialize(_select_anchor_terms(postings, phrases), "phrase_plans")
    pair_keys = ["term", "second", "gap"]
    term_pairs = materialize(phrase_plans.select(*pair_keys).distinct(), "probes")

    rarest_postings = postings.join(broadcast_if_small(term_pairs), "term").selectExpr(
        "*", shift_expr
    )
    second_postings = postings.selectExpr(
        "term as second", "doc_id", "position as expected"
    )
    second_postings = second_postings.join(
        broadcast_if_small(term_pairs.select("second")), "second", "left_semi"
    )
    anchors = rarest_postings.selectExpr(
        "doc_id", "position", *pair_keys, "position + gap + shift as expected"
    ).join(second_postings.hint("merge"), ["doc_id", "expected", "second"], "left_semi")
    anchors = materialize(
        anchors.selectExpr("doc_id", "position as anchor", *pair_keys), "anchors"
    )

    term_offsets = anchors.join(broadcast_if_small(phrase_plans), pair_keys).selectExpr(
        "phrase", "doc_id", "anchor", "size(slots) as n_slots", "inline(slots)"
    )
    expected_postings = term_offsets.selectExpr("*", shift_expr).filter(
        "offset != 0 or shift = 0"
    )
    expected_postings = expected_postings.withColumn(
        "position", F.expr("anchor + offset + shift")
    )
    candidate_postings = postings.join(
        broadcast_if_small(anchors.select("doc_id").distinct()), "doc_id", "left_semi"
    )
    matched_postings = expected_postings.hint("merge").join(
        candidate_postings, ["doc_id", "position", "term"]
    )
    occurrences = matched_postings.groupBy("phrase", "doc_id", "anchor", "n_slots").agg(
        F.min("position").alias("first"),
        F.max("position").alias("last"),
        F.expr("size(collect_set(offset)) = n_slots as whole"),
        F.expr("size(collect_set(if(shift = 0, offset, null))) = n_slots as exact"),
    )
    return occurrences.filter("whole").select(
        "phrase", "doc_id", "first", "last", "exact"
    )


def _select_anchor_terms(postings: DataFrame, phrases: DataFrame) -> DataFrame:
    """Select the two rarest terms (`term` and `second`) of each phrase whose terms all appear in the index.

    `gap` is the offset of `second` from `term`, and `slots` lists every term in the phrase with its offset from `term`.
    """
    frequencies = postings.groupBy("term").agg(F.count("*").alias("frequency"))
    phrase_terms = (
        phrases.select("phrase")
        .distinct()
        .selectExpr("phrase", "posexplode(split(phrase, ' ')) as (place, term)")
    )
    indexed_terms = phrase_terms.filter(F.col("term") != _END_MARKER).join(
        frequencies, "term"
    )
    ranked_terms = indexed_terms.groupBy("phrase").agg(
        F.expr("sort_array(collect_list(struct(frequency, term, place))) as ranked")
    )
    term_pairs = ranked_terms.filter(
        "size(ranked) = size(split(phrase, ' '))"
    ).selectExpr(
        "*", "ranked[0] as rarest", "ranked[least(1, size(ranked) - 1)] as next"
    )
    return term_pairs.selectExpr(
        "phrase",
        "rarest.term as term",
        "next.term as second",
        "next.place - rarest.place as gap",
        "transform(ranked, word -> struct(word.term as term, word.place - rarest.place as offset)) as slots",
    )
