"""Detect and redact credentials, using broad regexes to find candidates and a random forest to drop false positives.

Features include a candidate's length, character-class transitions, dictionary word coverage, document path and
surrounding words. The forest is trained with Spark ML and compiled to one SQL expression, so a scan is a single pass
of built-in functions without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.columns import (
    select_with_row_struct,
    let,
    null_to_empty,
    with_struct_fields,
)

PLACEHOLDER = "[SECRET]"
CONTEXT_CHARS = 48

_ISSUER_PREFIX_PATTERN = "AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|hf_|npm_|[sr]k_live_|sk-|xox[abprs]-|eyJ|-----BEGIN"
_SECRET_KEYWORD_PATTERN = "pass|password|passwd|passphrase|pwd|secret|token|key|credentials?|bearer|authorization"

# Candidates: a URL password, a quoted or unquoted assigned value, a private key block with any headers, or a
# long token with a digit or an issuer prefix.
_URL_PASSWORD_PATTERN = r"(?<=:)[^\s:@/]{4,256}+(?=@\w)"
_QUOTED_VALUE_PATTERN = (
    r"""(?<=["'])(?![/\[<{]|\$[{(]|[\w+]++://)[^\s"']{6,}+(?=["'])"""
)
_UNQUOTED_VALUE_PATTERN = r"""(?![/\[]|Bearer\h)[^\s"'`,;&()<>{}=:]{6,}(?<!\.)={0,2}"""
_PRIVATE_KEY_PATTERN = (
    r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY(?: BLOCK)?-----"
    r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]{0,24}-----|[\w+/=\r\n]*+)"
)
_LONG_TOKEN_PATTERN = rf"(?:(?={_ISSUER_PREFIX_PATTERN})|(?=[A-Za-z_+/-]*+\d))[\w+/-]{{16,}}+(?:\.[\w-]{{16,}}+){{0,2}}={{0,2}}"
# An assigned value follows `=`, `:` or "<secret keyword> is". A lookbehind cannot match unbounded whitespace, so the
# prefix before the value is included in the match as the only capture group.
_PROSE_ASSIGNMENT_PATTERN = (
    rf"(?<=\w\h)(?=\h*+(?i:is)\h)(?<=(?i:{_SECRET_KEYWORD_PATTERN})\h)\h*+(?i:is)"
)
_VALUE_PREFIX_PATTERN = (
    rf"""((?:(?<=[=:])|{_PROSE_ASSIGNMENT_PATTERN})\h*+(?:["']?Bearer\h++)?["']?)"""
)
_CANDIDATE_PATTERN = rf"(?<![\w+/-])(?:{_URL_PASSWORD_PATTERN}|{_VALUE_PREFIX_PATTERN}(?:{_PRIVATE_KEY_PATTERN}|{_QUOTED_VALUE_PATTERN}|{_UNQUOTED_VALUE_PATTERN})|{_PRIVATE_KEY_PATTERN}|{_LONG_TOKEN_PATTERN})"

# Words that are common in identifiers and placeholders but not in random keys.
DICTIONARY = """
    access account admin api app auth build cache change client code config data default demo dummy enter env example
    fake false file first from get here hidden index info insert item key list local main manager model name none null
    number object optional page pass password path placeholder private public put read redacted replace request
    required response sample secret server service session settings string test text the this time todo token true
    type undefined update user value version with word xxx your
""".split()
_DICTIONARY_WORD_PATTERN = "|".join(sorted(DICTIONARY, key=len, reverse=True))
# Pronounceability heuristic: no run of five consonants, and no j, q, v or z before a consonant.
_PRONOUNCEABLE_PATTERN = (
    r"^(?!(?i:.*(?:[a-z&&[^aeiouy]]{5}|[jqvz][a-z&&[^aeiouy]])))\pL[\p{Ll}-]*+[!?]?$"
)

# Context patterns for a candidate's preceding words, surrounding words and document path.
_SECRET_CONTEXT_PATTERN = rf"(?i)({_SECRET_KEYWORD_PATTERN})\W{{0,6}}(is\W+)?$"
_ID_KEYWORD_PATTERN = r"commit|sha\d*|md5|hash|checksum|digest|etag|uuid|[\W_]id|order|version|revision|integrity"
_ID_CONTEXT_PATTERN = rf"(?i)({_ID_KEYWORD_PATTERN})\W{{0,6}}$"
_SAMPLE_CONTEXT_PATTERN = r"(?i)\b(example|sample|dummy|placeholder|fake)\b(?!\.[a-z])"
_SAMPLE_PATH_PATTERN = r"(?i)test|example|sample|fixture|docs?/|readme|\.lock$"
_CONFIG_PATH_PATTERN = r"(?i)\.env|config|settings|credential|secret|\.ya?ml$|\.pem$"


@dataclass(frozen=True)
class SecretForest:
    """A random forest in which each tree is a SQL expression that predicts 1 or 0 from the feature array `x`."""

    trees: tuple[str, ...]


def _collapse_spaces(text: Column) -> Column:
    return F.regexp_replace(text, r"\h++", " ")


def _extract_features(candidate: Column) -> dict[str, Column]:
    value, before, after, path = (
        null_to_empty(candidate[field])
        for field in ("value", "before", "after", "path")
    )
    before = _collapse_spaces(before)
    length = F.greatest(F.length(value), F.lit(1))

    def match_rate(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    features = {
        "length": length,
        "transitions": match_rate("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"),
        "repeats": match_rate(r"(.)(?=\1)"),
        "digits": match_rate("[0-9]"),
        "capitals": match_rate("[A-Z]"),
        "separators": match_rate("[-_./]"),
        "hexadecimal": value.rlike("^[0-9a-fA-F-]++$"),
        "issued": value.rlike(f"^(?:{_ISSUER_PREFIX_PATTERN})"),
        "dictionary": 1
        - F.length(F.regexp_replace(F.lower(value), _DICTIONARY_WORD_PATTERN, ""))
        / length,
        "sample_path": path.rlike(_SAMPLE_PATH_PATTERN),
        "settings_path": path.rlike(_CONFIG_PATH_PATTERN),
        "named_secret": before.rlike(_SECRET_CONTEXT_PATTERN)
        | before.rlike(r"://[^\s/]+:$") & after.startswith("@"),
        "in_sentence": before.endswith(": ") & after.rlike(r"^[.,]? \pL"),
        "predicate": before.rlike(r"(?i)\bis $") & value.rlike(_PRONOUNCEABLE_PATTERN),
        "named_id": before.rlike(_ID_CONTEXT_PATTERN),
        "near_samples": F.concat(before, F.lit(" "), after).rlike(
            _SAMPLE_CONTEXT_PATTERN
        ),
    }
    return {name: feature.cast("double") for name, feature in features.items()}


def fit_secret_forest(
    findings: DataFrame,
    n_trees: int = 21,
    max_depth: int = 9,
    max_findings: int = 100_000,
    seed: int = 1,
) -> SecretForest:
    """Fit a forest to at most `max_findings` labelled candidates: `(value, before, after, path, is_secret)`.

    Unlabelled rows are ignored and null strings are treated as empty. With no labelled rows, the forest classifies
    every candidate as a secret.
    """
    columns = ["value", "before", "after", "path", "is_secret"]
    sample = (
        findings.select(*columns)
        .filter("is_secret is not null")
        .orderBy(F.xxhash64(*columns))
        .limit(max_findings)
    )
    if sample.isEmpty():
        return SecretForest(("1",))
    features = _extract_features(F.struct(*columns))
    featurized = sample.withColumns(
        {**features, "label": F.col("is_secret").cast("double")}
    )
    examples = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(featurized)
    classifier = RandomForestClassifier(
        numTrees=n_trees, maxDepth=max_depth, featureSubsetStrategy="0.5", seed=seed
    )
    trees = classifier.fit(examples).trees
    return SecretForest(
        tuple(_tree_to_sql(iter(tree.toDebugString.splitlines()[1:])) for tree in trees)
    )


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the lines of a Spark ML tree's debug string to a SQL expression.

    Each node is either a leaf or a split: `If (feature 3 <= 0.5)`, the left subtree, `Else ...`, the right subtree.
    """
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return str(round(float(line.removeprefix("Predict:"))))
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_to_sql(lines)
    _ = next(lines)
    right_sql = _tree_to_sql(lines)
    return f"if(x[{feature}] <= {threshold}d, {left_sql}, {right_sql})"


def _split_on_candidates(text: Column) -> Column:
    """Split text into a struct of candidate `values` and the `gaps` before, between and after them."""

    def build_segments(matches: Column, prefixes: Column) -> Column:
        values = F.zip_with(
            matches,
            prefixes,
            lambda match, prefix: F.substr(match, F.length(prefix) + 1),
        )
        gaps = F.zip_with(
            F.split(text, _CANDIDATE_PATTERN),
            prefixes,
            lambda gap, prefix: F.concat_ws("", gap, prefix),
        )
        return F.struct(values.alias("values"), gaps.alias("gaps"))

    def split_if_matched(matches: Column) -> Column:
        segments = let(
            F.regexp_extract_all(text, F.lit(_CANDIDATE_PATTERN), 1),
            lambda prefixes: build_segments(matches, prefixes),
        )
        unsplit = F.struct(matches.alias("values"), F.array(text).alias("gaps"))
        return F.when(F.size(matches) > 0, segments).otherwise(unsplit)

    return let(
        F.regexp_extract_all(text, F.lit(_CANDIDATE_PATTERN), 0), split_if_matched
    )


def _build_candidates(segments: Column, path: Column) -> Column:
    def add_context(value: Column, index: Column) -> Column:
        preceding_text = F.concat_ws(
            "", F.get(segments["values"], index - 1), segments.gaps[index]
        )
        before = F.right(_collapse_spaces(preceding_text), F.lit(CONTEXT_CHARS))
        after = F.left(
            F.concat_ws(
                "", segments.gaps[index + 1], F.get(segments["values"], index + 1)
            ),
            F.lit(CONTEXT_CHARS),
        )
        return F.struct(
            value.alias("value"),
            before.alias("before"),
            after.alias("after"),
            path.alias("path"),
        )

    return F.transform(segments["values"], add_context)


def _path(documents: DataFrame, path_col: str) -> Column:
    return F.col(path_col) if path_col in documents.columns else F.lit("")


def list_candidates(documents: DataFrame, path_col: str = "source") -> DataFrame:
    """Return a `(doc_id, value, before, after, path)` row per candidate, to be labelled for `fit_secret_forest`."""
    candidates = let(
        _split_on_candidates(null_to_empty("text")),
        lambda segments: _build_candidates(segments, _path(documents, path_col)),
    )
    return documents.select("doc_id", F.inline(candidates))


def scan_secrets(
    documents: DataFrame,
    forest: SecretForest,
    path_col: str = "source",
    cutoff: float = 0.5,
) -> DataFrame:
    """Add `n_candidates`, `secrets` (the candidates scoring above `cutoff`) and the `redacted` text.

    Each secret has zero-based `start` and `end` offsets in code points and a `score`, the fraction of trees voting for
    it. `path_col` names the document path column, which is treated as empty if null or missing. Null text has no
    candidates and stays null. Duplicate rows are preserved, and existing columns with the output names are overwritten.
    """
    segments_col, features_col, scores_col = (f"_{uuid4().hex}" for _ in range(3))
    candidates = _build_candidates(F.col(segments_col), _path(documents, path_col))
    vectors = F.transform(
        candidates, lambda candidate: F.array(*_extract_features(candidate).values())
    )
    scores_sql = f"transform({features_col}, x -> ({' + '.join(forest.trees)}) / {len(forest.trees)})"
    scored = documents.withColumn(
        segments_col, _split_on_candidates(null_to_empty("text"))
    ).withColumn(features_col, vectors)
    scored = scored.withColumn(scores_col, F.expr(scores_sql))
    values = F.col(segments_col)["values"]
    gaps = F.col(segments_col)["gaps"]

    def redact_segment(value: Column, index: Column) -> Column:
        return F.concat(
            F.when(F.col(scores_col)[index] > cutoff, PLACEHOLDER).otherwise(value),
            gaps[index + 1],
        )

    def build_span(end: Column, index: Column) -> Column:
        start = end - F.length(values[index])
        return F.struct(
            start.alias("start"),
            end.alias("end"),
            F.col(scores_col)[index].alias("score"),
        )

    ends = _prefix_sums(
        F.transform(
            values, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
    )
    redacted = F.when(
        F.col("text").isNotNull(),
        F.concat(gaps[0], F.array_join(F.transform(values, redact_segment), "")),
    )
    result = F.struct(
        F.size(values).cast("long").alias("n_candidates"),
        F.filter(F.transform(ends, build_span), lambda span: span.score > cutoff).alias(
            "secrets"
        ),
        redacted.alias("redacted"),
    )
    return with_struct_fields(
        scored, result, ["n_candidates", "secrets", "redacted"]
    ).drop(segments_col, features_col, scores_col)


def redact_secrets(
    documents: DataFrame,
    forest: SecretForest,
    path_col: str = "source",
    cutoff: float = 0.5,
) -> DataFrame:
    """Redact `text`, preserving all rows and columns. If `n_chars` exists, update it where the text changed."""
    scanned = scan_secrets(
        select_with_row_struct(
            documents, "text", _path(documents, path_col).alias("path")
        ),
        forest,
        "path",
        cutoff,
    )
    row = F.col("row").withField("text", F.col("redacted"))
    if "n_chars" in documents.columns:
        row = row.withField(
            "n_chars", F.expr("if(redacted != text, length(redacted), row.n_chars)")
        )
    return scanned.select(row.alias("row")).select("row.*")


def _prefix_sums(numbers: Column, block_size: int = 256) -> Column:
    """Compute inclusive prefix sums, using block sums to avoid a full quadratic scan on texts with many candidates."""

    def sum_array(values: Column) -> Column:
        return F.aggregate(
            values, F.lit(0).cast("long"), lambda acc, value: acc + value
        )

    def accumulate(values: Column) -> Column:
        def prefix_sum_at(block_sums: Column, index: Column) -> Column:
            block_index = (index / block_size).cast("int")
            return sum_array(F.slice(block_sums, 1, block_index)) + sum_array(
                F.slice(values, block_index * block_size + 1, index % block_size + 1)
            )

        block_starts = F.sequence(F.lit(1), F.size(values) + 1, F.lit(block_size))
        block_sums = F.transform(
            block_starts, lambda start: sum_array(F.slice(values, start, block_size))
        )
        return let(
            block_sums,
            lambda sums: F.transform(
                values, lambda _, index: prefix_sum_at(sums, index)
            ),
        )

    return let(numbers, accumulate)
