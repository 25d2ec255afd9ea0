"""Pseudonymization of personal data (PII) with realistic surrogates, consistent across a corpus.

Each distinct entity gets a candidate surrogate from a keyed hash. A candidate that is assigned to
another entity, or that matches a real value in the corpus, is rejected and regenerated. Across all
documents, mentions of the same entity share a surrogate and different entities stay distinct.

Collisions are resolved by aggregating the entity table; no mapping is collected to the driver.
Only documents that contain PII are checkpointed and shuffled. The rest, usually the majority, are
identified by a second scan and passed through unchanged.
"""

from collections.abc import Mapping
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_set,
    inline,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tourledger.llm.corpus import (
    with_lookup_columns,
    checkpoint,
    document_key,
    alias_columns,
    rowwise_arrow_udf,
    unique_column_name,
    sanitize_text,
)
from tourledger.llm.entities import COMMON_NAMES, find_mentions
from tourledger.llm.lookalikes import propose, format_surrogate
from tourledger.operators.frames import union_all
from tourledger.operators.lookups import lookup_join, anti_join

_SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string>>"
_MENTIONS_SCHEMA = "array<struct<start: int, end: int, kind: string, value: string>>"


def replace_personal_data(
    docs: DataFrame,
    key: bytes | None = None,
    given_names: Mapping[str, str] = COMMON_NAMES,
) -> DataFrame:
    """Replace PII in each row's ``text`` with surrogates and record their spans in ``surrogates``.

    Each span has a ``kind`` and zero-based ``start`` and ``end`` character offsets in the new text.
    All other text is unchanged, nulls are preserved, and duplicate rows get the same result.

    Person names are detected by a title or by one of the ``given_names``. Use
    ``build_name_kind_map`` to extend the common names with a custom list.

    Pass a secret ``key`` to get the same surrogates across corpora, barring collisions. The key
    defaults to a digest of all detected entities, so results are reproducible only on the same
    data. Intermediate tables in the checkpoint directory contain raw PII until the application
    ends.
    """
    detected_mentions = rowwise_arrow_udf(
        partial(find_mentions, known=given_names), _MENTIONS_SCHEMA
    )(sanitize_text())
    mentions_col = unique_column_name(docs, "mentions")
    pii_docs = checkpoint(
        docs.withColumn(mentions_col, detected_mentions).filter(size(mentions_col) > 0)
    )
    mentions = pii_docs.select(*alias_columns(document_key()), mentions_col).select(
        *document_key(), inline(mentions_col)
    )
    mapping = assign_surrogates(mentions, key)
    edit = struct("start", "end", "kind", "surrogate")
    edits = lookup_join(mentions, mapping, ["kind", "value"], "inner").groupBy(
        *document_key()
    )
    edits = edits.agg(sort_array(collect_set(edit)).alias("edits"))

    def build_output_columns(match: Column) -> dict[str, Column]:
        apply_edits_udf = rowwise_arrow_udf(
            _apply_edits, f"struct<text: string, spans: {_SPANS_SCHEMA}>"
        )
        result = apply_edits_udf(sanitize_text(), match["edits"])
        return {"text": result["text"], "surrogates": result["spans"]}

    clean_docs = docs.filter(size(detected_mentions) == 0).withColumn(
        "surrogates", array().cast(_SPANS_SCHEMA)
    )
    return with_lookup_columns(
        pii_docs.drop(mentions_col), edits, document_key(), build_output_columns
    ).union(clean_docs)


def assign_surrogates(mentions: DataFrame, key: bytes | None = None) -> DataFrame:
    """Assign each distinct ``kind`` and ``value`` a ``surrogate`` that is unique within its kind.

    A surrogate never equals a real value of the same kind, except that common given names may be
    substituted for one another.
    """
    pending = checkpoint(mentions.select("kind", "value").distinct())
    key = key or _compute_digest(pending)
    reserved_values = pending.filter(~col("kind").endswith("_name")).withColumnRenamed(
        "value", "surrogate"
    )
    assignments = []
    for attempt in count():
        propose_udf = rowwise_arrow_udf(partial(propose, key, attempt), "string")
        candidates = checkpoint(
            pending.withColumn("surrogate", propose_udf("kind", "value"))
        )
        all_surrogates = union_all(
            [
                candidates,
                reserved_values,
                *(assigned.drop("value") for assigned in assignments),
            ]
        )
        # Given names of all genders share one surrogate namespace.
        namespace = regexp_replace("kind", r"\w+_name", "name")
        resolved = all_surrogates.groupBy(namespace, "surrogate").agg(
            F.min(struct("value", "kind")).alias("winner")
        )
        # Reserved and assigned surrogates have a null value, which sorts first and prevents reuse.
        accepted = resolved.select("winner.*", "surrogate").filter("value != surrogate")
        assignments.append(checkpoint(accepted))
        if assignments[-1].count() == candidates.count():
            return union_all(assignments)
        pending = anti_join(candidates, assignments[-1], ["kind", "value"]).drop(
            "surrogate"
        )


def _compute_digest(entities: DataFrame) -> bytes:
    hashes = (bit_xor(xxhash64(lit(salt), "kind", "value")) for salt in range(4))
    return repr(tuple(entities.agg(*hashes).first())).encode()


def _apply_edits(text: str, edits: list[dict]) -> tuple[str, list[tuple]]:
    parts = []
    spans = []
    input_offset = 0
    output_offset = 0
    for edit in edits:
        unchanged = text[input_offset : edit["start"]]
        surrogate = format_surrogate(
            text[edit["start"] : edit["end"]], edit["kind"], edit["surrogate"]
        )
        parts += [unchanged, surrogate]
        input_offset = edit["end"]
        output_offset = output_offset + len(unchanged) + len(surrogate)
        spans.append((output_offset - len(surrogate), output_offset, edit["kind"]))
    return "".join(parts) + text[input_offset:], spans
