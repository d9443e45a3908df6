"""Language-independent template mining for failure messages.

Obvious variables are masked first: quoted text, bracketed values, ids and numbers. A token is then
treated as variable if many distinct tokens share its context (the previous and next token). Rare
messages have too few variants and keep all their tokens, so a new cause gets its own template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    get,
    md5,
    posexplode,
    regexp_replace,
    split,
    struct,
    transform,
    trim,
    when,
)

from gatebook.distributed.joins import join_skewed_lookup
from gatebook.distributed.workspace import checkpoint
from gatebook.functions.messages import message_client_address, message_login_name
from gatebook.functions.text import GUID_PATTERN

WILDCARD = "<*>"
MIN_VARIANTS = 5

# (pattern, replacement) pairs for masking variable text, applied in order.
_MASKS = [
    (r"""(?<!\w)(['"]).*?\1(?!\w)""", f"$1{WILDCARD}$1"),
    (r"([„“«「])[^“”»」]*+([“”»」])", f"$1{WILDCARD}$2"),
    (r"\[([^\[\]:]*+: ?)[^\]]*+\]", f"[$1{WILDCARD}]"),
    (rf"{GUID_PATTERN}|\b\d\w*+(?:[.:]\w++)*+", WILDCARD),
]
_WILDCARD_RUN_PATTERN = r"<\*>(?:[\s>,;/-]++<\*>)++"


def mine_message_templates(
    shredded_failures: DataFrame, min_variants: int = MIN_VARIANTS
) -> DataFrame:
    """Return one row per ``template`` with message and server counts, time range and an example.

    ``n_without_login`` and ``n_without_address`` count the messages for which extraction returns
    null, which helps identify unsupported message formats.
    """
    message = col("message")
    shape_stats = checkpoint(
        shredded_failures.filter(message.isNotNull())
        .groupBy(_mask_variables(message).alias("shape"), "server_name")
        .agg(
            count("*").alias("n_messages"),
            count_if(message_login_name(message).isNull()).alias("n_without_login"),
            count_if(message_client_address(message).isNull()).alias(
                "n_without_address"
            ),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            F.min(message).alias("example_message"),
        )
    )
    templates = _learn_templates(shape_stats.select("shape").distinct(), min_variants)
    return (
        shape_stats.join(templates, "shape", "left")
        .groupBy(coalesce("template", "shape").alias("template"))
        .agg(
            F.sum("n_messages").alias("n_messages"),
            count_distinct("server_name").alias("n_servers"),
            F.sum("n_without_login").alias("n_without_login"),
            F.sum("n_without_address").alias("n_without_address"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.min("example_message").alias("example_message"),
        )
    )


def _mask_variables(message: Column) -> Column:
    masked = trim(regexp_replace(message, r"\s+", " "))
    for pattern, replacement in _MASKS:
        masked = regexp_replace(masked, pattern, replacement)
    return regexp_replace(masked, _WILDCARD_RUN_PATTERN, WILDCARD)


def _learn_templates(shapes: DataFrame, min_variants: int) -> DataFrame:
    """Return a ``template`` for each masked message (``shape``) that still has variable tokens."""
    tokenized = shapes.select(
        "shape", md5("shape").alias("shape_id"), split("shape", " ").alias("words")
    )
    context = struct(
        get("words", col("position") - 1).alias("before"),
        get("words", col("position") + 1).alias("after"),
    )
    tokens = checkpoint(
        tokenized.select(
            "shape_id", "words", posexplode("words").alias("position", "word")
        ).select("shape_id", "position", "word", context.alias("neighbours"))
    )
    variable_contexts = (
        tokens.groupBy("neighbours")
        .agg(count_distinct("word").alias("rivals"))
        .filter(col("rivals") >= min_variants)
    )
    variable_positions = (
        join_skewed_lookup(tokens, variable_contexts, ["neighbours"], "left_semi")
        .groupBy("shape_id")
        .agg(collect_list("position").alias("positions"))
    )
    masked_tokens = transform(
        "words",
        lambda token, i: when(array_contains("positions", i), WILDCARD).otherwise(
            token
        ),
    )
    template = regexp_replace(
        array_join(masked_tokens, " "), _WILDCARD_RUN_PATTERN, WILDCARD
    )
    return tokenized.join(variable_positions, "shape_id").select(
        "shape", template.alias("template")
    )
