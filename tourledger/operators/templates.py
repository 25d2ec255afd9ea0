"""Render message templates by substituting ``{{placeholders}}``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    col,
    concat,
    concat_ws,
    flatten,
    lit,
    map_keys,
    max_by,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    try_element_at,
    when,
    zip_with,
)

from tourledger.operators.lookups import lookup_join

_PLACEHOLDER = r"\{\{(\w+)\}\}"


def get_current_templates(templates_df: DataFrame) -> DataFrame:
    """Return the latest active template per type, with subject and body split at placeholders."""

    def tokenize(name: str) -> Column:
        text = col(name)
        placeholders = regexp_extract_all(text, lit(_PLACEHOLDER), 1)
        return struct(
            split(text, _PLACEHOLDER).alias("pieces"), placeholders.alias("holes")
        ).alias(name)

    template = struct(
        "template_id", "cc_recipients", tokenize("subject"), tokenize("body")
    )
    latest = max_by(template, "template_id").alias("newest")
    active_df = templates_df.filter("is_active")
    return (
        active_df.groupBy("template_type")
        .agg(latest)
        .select("template_type", "newest.*")
    )


def render_templates(events_df: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Render the current template for each event's ``template_type`` from its ``facts`` map.

    Adds ``template_id``, ``cc_recipients``, ``subject``, ``body`` and ``missing_fields``. The last
    lists placeholders with a null value, which render as empty, and placeholders absent from
    ``facts``, which are left as written. Substitution is single-pass, so a value that looks like a
    placeholder is not expanded. A null subject or body stays null. Events whose type has no active
    template are dropped.
    """

    def get_value(name: Column) -> Column:
        return try_element_at("facts", name)

    def substitute(name: Column) -> Column:
        raw_text = concat(lit("{{"), name, lit("}}"))
        return when(array_contains(map_keys("facts"), name), get_value(name)).otherwise(
            raw_text
        )

    def render(column: str) -> Column:
        parts = zip_with(
            f"{column}.pieces",
            f"{column}.holes",
            lambda literal, placeholder: concat_ws(
                "", literal, substitute(placeholder)
            ),
        )
        return array_join(parts, "")

    placeholders = array_distinct(
        flatten(array_compact(array("subject.holes", "body.holes")))
    )
    missing = array_join(
        sort_array(F.filter(placeholders, lambda name: get_value(name).isNull())), ","
    )
    matched_df = lookup_join(
        events_df, get_current_templates(templates_df), ["template_type"], "inner"
    )
    rendered_cols = {
        "subject": render("subject"),
        "body": render("body"),
        "missing_fields": missing,
    }
    return matched_df.withColumns(rendered_cols).drop("facts")
