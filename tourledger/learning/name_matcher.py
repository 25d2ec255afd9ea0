"""Supervised entity resolution of free-text traveler names.

Staff review unresolved names manually. A *decision* has ``client_id``, ``name_text`` and the chosen
``traveler_id``, which is null if none of the client's travelers match. A model trained on these
labels weighs typos, missing middle names and duplicate names, and accepts high-confidence matches.
It is evaluated on held-out decisions against a baseline that always picks the nearest name.
"""

import os
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    avg,
    col,
    concat,
    concat_ws,
    count_if,
    expr,
    get,
    greatest,
    inline,
    isnull,
    left,
    length,
    lit,
    min_by,
    pmod,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
)

from tourledger.functions.text import fold, tokenize_name
from tourledger.learning.training import fit, publish_model, score
from tourledger.operators.frames import hint_sort_merge_join
from tourledger.operators.fuzzy import find_fuzzy_matches
from tourledger.operators.lookups import lookup_join, build_name_index
from tourledger.plans.exports.names import match_free_text_names
from tourledger.sources.export_folder import export_records
from tourledger.sources.files import materialize
from tourledger.sources.store import Location, Store, StoreSource, Tables, open_store

NAME_DECISIONS = "name_decisions"
_NAME_KEY = ["client_id", "name_text"]
_FEATURES = [
    "edits",
    "edit_share",
    "has_same_letters",
    "typed_is_cut",
    "stored_form",
    "has_namesakes",
    "lead",
    "is_best",
    "word_before",
    "word_after",
]
# Maximum n-gram length, in words, when searching the text for a name.
_NAME_WORDS = 3
# An edit distance of two, plus one for each side that uses a partial name.
_MAX_COST = 4


class _TravelerNameIndex(NamedTuple):
    """Traveler name variants (``forms``) and their distinct strings per client (``texts``)."""

    forms: DataFrame
    texts: DataFrame


def learn_name_matcher(
    spark: SparkSession,
    source: StoreSource,
    *,
    decisions: DataFrame | None = None,
    exports: Location | None = None,
    output: Location | None = None,
    model: Location | None = None,
    confidence: float = 0.9,
) -> DataFrame:
    """Suggest a traveler for each record that ``match_free_text_travelers`` leaves unresolved.

    ``decisions`` defaults to the ``name_decisions`` table and is not needed if ``model`` points to
    a saved model. ``outcome`` is ``accepted`` if the best candidate's probability is at least
    ``confidence``, ``undecided`` if it is lower, and ``no_candidate`` if none of the client's
    travelers has a similar name.
    """
    store = open_store(spark, source, output)
    variants = materialize(_stored_name_variants(store))
    name_index = _TravelerNameIndex(
        variants, materialize(variants.select("client_id", "stored").distinct())
    )
    if model:
        fitted_model = PipelineModel.load(os.fspath(model))
    else:
        decisions = store[NAME_DECISIONS] if decisions is None else decisions
        fitted_model = _train_model(
            store, _resolve_majority_decisions(decisions), name_index, confidence
        )

    matches = match_free_text_names(
        export_records(spark, store, exports, ["other"]), store
    )
    unresolved = materialize(
        matches.filter("match_status != 'matched'").drop("traveler_id")
    )
    best_candidates = _select_best_candidates(
        fitted_model, _generate_candidates(unresolved, name_index)
    )
    meets_threshold = col("match_probability") >= confidence
    outcome = (
        when(meets_threshold, "accepted")
        .when(~meets_threshold, "undecided")
        .otherwise("no_candidate")
    )
    return (
        lookup_join(unresolved, hint_sort_merge_join(best_candidates), _NAME_KEY)
        .select(
            "source_id", *_NAME_KEY, "match_status", "traveler_id", "match_probability"
        )
        .withColumn("outcome", outcome)
    )


def _resolve_majority_decisions(decisions: DataFrame) -> DataFrame:
    """Select each name's most frequent decision as ``chosen_id``; null (no match) wins ties."""
    votes = decisions.groupBy(*_NAME_KEY, "traveler_id").count()
    sort_key = struct("count", isnull("traveler_id"), "traveler_id")
    chosen_id = F.max(sort_key)["traveler_id"].alias("chosen_id")
    return materialize(votes.groupBy(*_NAME_KEY).agg(chosen_id))


def _train_model(
    store: Store,
    labeled_names: DataFrame,
    name_index: _TravelerNameIndex,
    confidence: float,
) -> PipelineModel:
    """Train, evaluate and save a model using an 80/20 train/holdout split of the labeled names."""
    candidates = materialize(_generate_candidates(labeled_names, name_index))
    is_held_out = pmod(xxhash64(*_NAME_KEY), lit(5)) == 0
    is_match = expr("traveler_id <=> chosen_id")
    train_df = candidates.join(
        hint_sort_merge_join(labeled_names.filter(~is_held_out)), _NAME_KEY
    )
    model = fit(train_df.withColumn("is_meant", is_match), _FEATURES, "is_meant")

    accepted_correct = when(
        col("match_probability") >= confidence, is_match.cast("int")
    )
    nearest_id = min_by("traveler_id", struct("cost", -col("traveler_id"))).alias(
        "nearest_id"
    )
    baseline_correct = expr(
        "if(nearest_id IS NULL, NULL, int(nearest_id <=> chosen_id))"
    )
    predicted_id = when(col("match_probability") >= 0.5, col("traveler_id"))
    metrics = (
        labeled_names.filter(is_held_out)
        .join(
            hint_sort_merge_join(_select_best_candidates(model, candidates)),
            _NAME_KEY,
            "left",
        )
        .join(
            hint_sort_merge_join(candidates.groupBy(*_NAME_KEY).agg(nearest_id)),
            _NAME_KEY,
            "left",
        )
        .agg(
            F.count("*").alias("held_out_decisions"),
            avg(accepted_correct).alias("precision"),
            try_divide(F.sum(accepted_correct), F.count("chosen_id")).alias("recall"),
            avg(predicted_id.eqNullSafe(col("chosen_id")).cast("int")).alias(
                "accuracy"
            ),
            avg(baseline_correct).alias("nearest_name_precision"),
            try_divide(F.sum(baseline_correct), F.count("chosen_id")).alias(
                "nearest_name_recall"
            ),
            avg(expr("int(nearest_id <=> chosen_id)")).alias("nearest_name_accuracy"),
        )
    )
    publish_model(store, "match_probability", model, metrics.first().asDict())
    return model


def _select_best_candidates(model: PipelineModel, candidates: DataFrame) -> DataFrame:
    """Return the candidate with the highest match probability for each name."""
    best = F.max(struct("match_probability", "traveler_id")).alias("best")
    scored = score(model, candidates, "match_probability")
    return scored.groupBy(*_NAME_KEY).agg(best).select(*_NAME_KEY, "best.*")


def _normalize_name(name: Column) -> Column:
    return array_join(tokenize_name(translate(fold(name), ".()", "   ")), " ")


def _sorted_characters(column: str) -> Column:
    return sort_array(split(column, ""))


def _input_name_variants(names: DataFrame) -> DataFrame:
    """Generate input name variants: full text, no middle word, and n-grams to skip remarks."""
    words = col("words")

    def build_variant(
        text: Column, before: Column | str = "", after: Column | str = ""
    ) -> Column:
        # Normalize numbers to 0 so that "+1" and "+2" produce the same feature.
        context_cols = (
            regexp_replace(concat_ws("", lit(word)), r"\d+", "0").alias(name)
            for name, word in (("word_before", before), ("word_after", after))
        )
        return struct(text.alias("typed"), *context_cols)

    def build_ngrams(size: int) -> Column:
        def build_ngram(_: Column, index: Column) -> Column:
            text = array_join(F.slice(words, index + 1, size), " ")
            return build_variant(text, get(words, index - 1), get(words, index + size))

        return F.slice(
            transform(words, build_ngram), 1, greatest(F.size(words) - size + 1, lit(0))
        )

    base_variants = array(
        build_variant(col("whole")),
        build_variant(regexp_replace("whole", r"^(\S+) \S+ (\S+)$", "$1 $2")),
    )
    variants = concat(
        base_variants, *(build_ngrams(size) for size in range(2, _NAME_WORDS + 1))
    )
    return (
        names.filter("client_id IS NOT NULL")
        .select(*_NAME_KEY)
        .distinct()
        .withColumn("whole", _normalize_name(col("name_text")))
        .withColumn("words", split("whole", " "))
        .select(*_NAME_KEY, "whole", inline(array_distinct(variants)))
        .withColumn("typed_is_cut", col("typed") != col("whole"))
        .drop("whole")
    )


def _stored_name_variants(tables: Tables) -> DataFrame:
    """Index each client's traveler name variants, mapping each variant to its newest traveler."""
    first = "first_name"
    middle = "middle_name"
    last = "last_name"
    initial = left(first, lit(1))
    orders_by_variant = {
        "whole": [(first, middle, last), (last, first, middle)],
        "no_middle": [(first, last), (last, first)],
        "initial": [(initial, last), (last, initial)],
    }
    variants = (
        struct(
            lit(variant).alias("stored_form"),
            _normalize_name(concat_ws(" ", *order)).alias("stored"),
        )
        for variant, orders in orders_by_variant.items()
        for order in orders
    )
    traveler_variants = (
        tables["travelers"]
        .select(
            "client_id", "traveler_id", middle, inline(array_distinct(array(*variants)))
        )
        .filter(f"stored_form != 'no_middle' OR trim({middle}) != ''")
    )
    return build_name_index(
        traveler_variants, ["client_id", "stored", "stored_form"], "traveler_id"
    )


def _generate_candidates(names: DataFrame, name_index: _TravelerNameIndex) -> DataFrame:
    """Pair each name with the client's travelers within edit distance 2 and compute features."""
    input_variants = materialize(_input_name_variants(names))
    pairs = find_fuzzy_matches(
        input_variants.select("client_id", "typed").distinct(), name_index.texts
    )
    cost = expr("distance + int(typed_is_cut) + int(stored_form != 'whole')").alias(
        "cost"
    )
    variant_cols = ("typed_is_cut", "stored_form", "word_before", "word_after")
    match_struct = struct(
        cost, "distance", *variant_cols, "candidates", "typed", "stored"
    )
    closest_matches = materialize(
        pairs.join(hint_sort_merge_join(input_variants), ["client_id", "typed"])
        .join(hint_sort_merge_join(name_index.forms), ["client_id", "stored"])
        .groupBy(*_NAME_KEY, "traveler_id")
        .agg(F.min(match_struct).alias("reading"))
        .select(*_NAME_KEY, "traveler_id", "reading.*")
    )
    # Costs are small integers, so cumulative counts per cost are enough to rank the candidates.
    costs = range(_MAX_COST + 1)
    cumulative_counts = closest_matches.groupBy(*_NAME_KEY).agg(
        array(*(count_if(col("cost") <= threshold) for threshold in costs)).alias(
            "within"
        )
    )
    second_best_cost = F.size(F.filter("within", lambda count: count <= 1))
    return lookup_join(
        closest_matches, hint_sort_merge_join(cumulative_counts), _NAME_KEY
    ).select(
        *_NAME_KEY,
        "traveler_id",
        "cost",
        col("distance").cast("string").alias("edits"),
        (col("distance") / (length("stored") + 1)).alias("edit_share"),
        (_sorted_characters("typed") == _sorted_characters("stored")).alias(
            "has_same_letters"
        ),
        *variant_cols,
        (col("candidates") > 1).alias("has_namesakes"),
        (second_best_cost - col("cost")).alias("lead"),
        (second_best_cost > col("cost")).alias("is_best"),
    )
