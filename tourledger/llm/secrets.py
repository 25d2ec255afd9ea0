"""Secret scanning: a broad regex finds candidates and a random forest filters out false positives.

The forest is trained on manually reviewed findings. Its features include a candidate's length,
character class transitions, dictionary word coverage, document path and surrounding words. The
trained trees are compiled to SQL, so the scan uses only built-in functions, and only the
candidates are shuffled.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat_ws,
    expr,
    greatest,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
)

from tourledger.llm.corpus import (
    bounded_sample,
    checkpoint,
    document_key,
    alias_columns,
)
from tourledger.operators.frames import compute_once

# Words commonly found in placeholders and identifiers.
DICTIONARY = (
    "abstract access account address admin api application auth base bucket builder cache change "
    "class client code config connection content context create data default delete demo dummy "
    "enter env error event example factory fake field file format get goes handler here host index "
    "input insert item key length list load local login manager message model name none null "
    "number object option output page param pass path placeholder private process provider "
    "public query read redacted replace request required resource response result sample "
    "secret server service session set source state store string system table test text time "
    "todo token type update user value version word write your"
).split()

# Keyword patterns that classify a candidate's surrounding context.
_CREDENTIAL_WORDS = "secret|token|passw|pwd|key|auth|bearer|credential"
_HARMLESS_WORDS = (
    r"commit|sha\d|md5|hash|checksum|digest|etag|uuid|(?<![a-z])id\b|revision|public"
)
_EXAMPLE_WORDS = "example|sample|dummy|fake|placeholder"
# Patterns that classify the document path.
_EXAMPLE_PATHS = (
    r"(^|[/_.-])(tests?|spec|fixtures?|examples?|docs?|mocks?|readme)([/_.-]|$)"
)
_SETTINGS_PATHS = (
    r"\.env|config|settings|credentials|secrets|\.(ya?ml|ini|properties|toml|tf)$"
)
_GENERATED_PATHS = r"lock|\.sum$|\.min\.js$|vendor/|node_modules/|\.log$"

# Matches the right-hand side of an assignment, or any long run of characters typical of keys.
_CANDIDATE_PATTERN = (
    r"(?<![\w+/-])(?:"
    r"""(?=[^\s"',;&]{8})(?<=[:=][ \t]{0,3}["']?)(?!//)[^\s"',;&]++"""
    r"|[\w+/-]{16,}+(?:\.[\w+/-]{8,}+){0,4}={0,2}+(?![\w\"'])"
    r"|[\w+/-]{16,}+"
    r")"
)
_CONTEXT_CHARACTERS = 48


@dataclass(frozen=True)
class SecretModel:
    """A random forest as one SQL expression per tree, plus the dictionary its features use."""

    trees: tuple[str, ...]
    dictionary: tuple[str, ...]

    def score(self, findings: DataFrame) -> DataFrame:
        """Add the ``probability`` that each finding is a real credential."""
        features = _build_features(self.dictionary)
        prediction_sum = aggregate(
            array(*map(expr, self.trees)), lit(0.0), lambda acc, x: acc + x
        )
        with_features = compute_once(findings.drop(*features, "probability"), features)
        return compute_once(
            with_features, {"probability": prediction_sum / len(self.trees)}
        ).drop(*features)


def fit_secret_model(
    reviewed: DataFrame,
    max_examples: int = 10_000,
    num_trees: int = 24,
    max_depth: int = 9,
    dictionary: Sequence[str] = tuple(DICTIONARY),
) -> SecretModel:
    """Train a model on at most ``max_examples`` findings with a non-null ``is_secret`` label.

    Findings have a ``path``, a ``value`` and the text ``before`` and ``after`` it, as returned by
    ``find_candidates``. Nulls in these columns are treated as empty strings. If there are no
    training examples, the model flags every candidate.
    """
    features = _build_features(dictionary)
    labelled = reviewed.filter("is_secret IS NOT NULL").select(
        "path",
        "before",
        "value",
        "after",
        col("is_secret").cast("double").alias("label"),
    )
    examples = checkpoint(
        bounded_sample(labelled, max_examples).select("label", *alias_columns(features))
    )
    if examples.isEmpty():
        return SecretModel(("1D",), tuple(dictionary))
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        examples
    )
    # With 0/1 labels, variance is equivalent to Gini impurity and a leaf's mean is its probability.
    forest = RandomForestRegressor(
        numTrees=num_trees, maxDepth=max_depth, minInstancesPerNode=2, seed=0
    )
    model = forest.fit(vectors.coalesce(1))
    tree_exprs = tuple(
        _tree_to_sql(tree.toDebugString, list(features)) for tree in model.trees
    )
    return SecretModel(tree_exprs, tuple(dictionary))


def find_candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Extract candidate credentials from the documents for scoring or review.

    Each candidate has a ``doc_id``, ``path``, ``start`` (zero-based character offset) and
    ``value``, plus up to 48 characters of context ``before`` and ``after`` it. The ``path``
    argument names the column that holds the document's source path. Null and empty texts yield no
    candidates, and duplicate rows are counted once.
    """
    path_col = col(path) if path else lit(None)
    values = regexp_extract_all("text", lit(_CANDIDATE_PATTERN), 0)
    keyed = docs.select(
        *alias_columns(document_key()), path_col.cast("string").alias("path"), "text"
    )
    matched = compute_once(keyed, {"values": values}).filter(size("values") > 0)
    key_columns = [*document_key(), "path"]
    split_docs = matched.select(
        *key_columns, "values", split("text", _CANDIDATE_PATTERN).alias("gaps")
    )
    preceding = "concat_ws('', get(values, number - 1), gaps[number])"
    candidates = split_docs.select(
        "*", posexplode("values").alias("number", "value")
    ).selectExpr(
        *key_columns,
        "number",
        "value",
        "length(gaps[number]) + length(value) AS advance",
        f"right({preceding}, {_CONTEXT_CHARACTERS}) AS before",
        f"left(gaps[number + 1], {_CONTEXT_CHARACTERS}) AS after",
    )
    cumulative_window = Window.partitionBy(*key_columns).orderBy("number")
    start = F.sum("advance").over(cumulative_window) - length("value")
    deduplicated = candidates.repartition(*key_columns).distinct()
    return deduplicated.select(
        "doc_id", "path", start.alias("start"), "value", "before", "after"
    )


def scan_secrets(
    docs: DataFrame, model: SecretModel, path: str | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return the ``find_candidates`` results whose ``probability`` is at least ``threshold``."""
    return model.score(find_candidates(docs, path)).filter(
        col("probability") >= threshold
    )


def _build_features(dictionary: Sequence[str]) -> dict[str, Column]:
    value, before, after, path = (
        coalesce(name, lit("")) for name in ("value", "before", "after", "path")
    )
    denominator = greatest(length(value), lit(1))

    def match_ratio(pattern: str) -> Column:
        """Return the fraction of the value's characters matched by the pattern."""
        return (
            length(value) - length(regexp_replace(value, pattern, ""))
        ) / denominator

    def contains_pattern(text: Column, pattern: str) -> Column:
        return text.rlike(f"(?i){pattern}")

    dictionary_pattern = "|".join(
        map(re.escape, sorted(dictionary, key=lambda word: (-len(word), word)))
    )
    last_word = regexp_extract(before, r"(?<![\w-])([\w-]++)\W*+$", 1)
    features = {
        "value_length": length(value),
        "digit_share": match_ratio("[0-9]"),
        "upper_share": match_ratio("[A-Z]"),
        "hex_share": match_ratio("[0-9a-fA-F]"),
        "symbol_share": match_ratio(r"[^\p{L}\p{N}]"),
        "digit_transitions": match_ratio("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"),
        "case_transitions": match_ratio("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "vowel_transitions": match_ratio(
            "(?i)[aeiou](?=[a-z&&[^aeiou]])|[a-z&&[^aeiou]](?=[aeiou])"
        ),
        "repeat_transitions": match_ratio(r"(.)(?=\1)"),
        "dictionary_coverage": match_ratio(f"(?i){dictionary_pattern}"),
        "example_path": contains_pattern(path, _EXAMPLE_PATHS),
        "settings_path": contains_pattern(path, _SETTINGS_PATHS),
        "generated_path": contains_pattern(path, _GENERATED_PATHS),
        "is_assigned": before.rlike("""[:=][ \t]*["']?$"""),
        "is_quoted": before.rlike("""["']$""") & after.rlike("""^["']"""),
        "named_credential": contains_pattern(last_word, _CREDENTIAL_WORDS),
        "named_harmless": contains_pattern(last_word, _HARMLESS_WORDS),
        "near_credential": contains_pattern(before, _CREDENTIAL_WORDS),
        "near_example": contains_pattern(concat_ws(" ", before, after), _EXAMPLE_WORDS),
    }
    return {name: feature.cast("double") for name, feature in features.items()}


def _tree_to_sql(debug_string: str, feature_names: Sequence[str]) -> str:
    """Compile a tree's debug string, which lists nodes in pre-order, to nested SQL ``if`` calls."""
    nodes = re.finditer(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)", debug_string)

    def compile_subtree() -> str:
        feature_index, threshold, prediction = next(nodes).groups()
        if prediction:
            return f"{prediction}D"
        return f"if({feature_names[int(feature_index)]} <= {threshold}D, {compile_subtree()}, {compile_subtree()})"

    return compile_subtree()
