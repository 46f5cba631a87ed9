"""Parsing of XML responses into catalogue rows, ratings and rejected responses."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    exists,
    flatten,
    inline,
    lit,
    posexplode,
    struct,
    transform,
    when,
    zeroifnull,
)

from ludorank.functions.markup import element_text, parse_document, root_name
from ludorank.functions.text import (
    clean_payload,
    finite_or_null,
    null_to_empty,
    parse_integer,
    parse_number,
)
from ludorank.functions.urls import url_parameter
from ludorank.operators.catalog import is_catalogued_type, is_rated_type
from ludorank.operators.responses import filter_ok_responses
from ludorank.sources.folders import materialize

COMMENT_FIELDS = (
    "comment: array<struct<_username: string, _rating: string, _value: string>>"
)
ITEM_FIELDS = """item: array<struct<
    _id: string,
    _type: string,
    name: array<struct<_value: string>>,
    yearpublished: struct<_value: string>,
    image: array<string>,
    thumbnail: array<string>,
    comments: struct<{comments}>
>>"""


@dataclass(frozen=True)
class ParseTarget:
    """Parsing and validation rules for one target table.

    `keeps` filters item elements by type before validation, so malformed items of other types are
    ignored. `convert` casts a selected item to typed fields, with null for unparseable values.
    The first check in `faults` that matches any converted item gives the rejection reason.
    """

    name: str
    comments_fields: str
    keeps: Callable[[Column], Column]
    convert: Callable[[Column], Column]
    faults: dict[str, Callable[[Column], Column]]
    to_rows: Callable[[Column], Column]


def _parse_catalog_entry(item: Column) -> Column:
    total = null_to_empty(item["comments"]["_totalitems"])
    return struct(
        item["position"].alias("item_pos"),
        parse_integer(item["_id"]).alias("item_id"),
        null_to_empty(item["_type"]).alias("item_type"),
        when(item["name"].isNotNull(), null_to_empty(item["name"][0]["_value"])).alias(
            "item_name"
        ),
        null_to_empty(item["yearpublished"]["_value"]).alias("year_published"),
        element_text(item["image"]).alias("image"),
        element_text(item["thumbnail"]).alias("thumbnail"),
        when(total == "", 0)
        .otherwise(parse_integer(total, "int"))
        .alias("ratings_count"),
    )


def _parse_rated_item(item: Column) -> Column:
    def parse_rating(comment: Column) -> Column:
        return struct(
            null_to_empty(comment["_username"]).alias("user_name"),
            parse_number(comment["_rating"]).cast("float").alias("rating"),
            null_to_empty(comment["_value"]).alias("comment"),
        )

    return struct(
        parse_integer(item["_id"]).alias("item_id"),
        transform(_get_comments(item), parse_rating).alias("ratings"),
    )


def _has_invalid_rating(item: Column) -> Column:
    return exists(item["ratings"], lambda row: finite_or_null(row["rating"]).isNull())


def _flatten_ratings(items: Column) -> Column:
    def get_item_ratings(item: Column) -> Column:
        return transform(
            item["ratings"], lambda row: row.withField("item_id", item["item_id"])
        )

    return flatten(transform(items, get_item_ratings))


def _get_comments(item: Column) -> Column:
    return coalesce(item["comments"]["comment"], array())


def _is_field_null(field: str) -> Callable[[Column], Column]:
    return lambda item: item[field].isNull()


CATALOG = ParseTarget(
    name="catalog",
    comments_fields="_totalitems: string",
    keeps=is_catalogued_type,
    convert=_parse_catalog_entry,
    faults={
        "bad_id": _is_field_null("item_id"),
        "no_name": _is_field_null("item_name"),
        "bad_total": _is_field_null("ratings_count"),
    },
    to_rows=lambda items: items,
)
RATINGS = ParseTarget(
    name="ratings",
    comments_fields=COMMENT_FIELDS,
    keeps=is_rated_type,
    convert=_parse_rated_item,
    faults={"bad_id": _is_field_null("item_id"), "bad_rating": _has_invalid_rating},
    to_rows=_flatten_ratings,
)


class ParsedResponses:
    """Rows, rejects and counts from the materialized or cached result of `validate_responses`.

    A response that fails validation for a target contributes no rows to that target.
    """

    def __init__(self, validated: DataFrame, *targets: ParseTarget):
        self._checked = validated
        self._targets = targets

    def items(self) -> DataFrame:
        """Return a catalogue row per selected item, with `raw_id` and its pre-filter `item_pos`."""
        return self._checked.select("raw_id", inline("catalog_rows"))

    def ratings(self) -> DataFrame:
        """Return one row per rating, with `raw_id` and `rating_pos` in document order."""
        exploded = self._checked.select("raw_id", posexplode("ratings_rows"))
        fields = (
            f"col.{field}" for field in ("user_name", "item_id", "rating", "comment")
        )
        return exploded.select("raw_id", (col("pos") + 1).alias("rating_pos"), *fields)

    def verdicts(self) -> DataFrame:
        """Return `n_rows` per response and `target`, plus the `reason` and `body` if rejected."""
        target_results = (
            struct(
                lit(target.name).alias("target"),
                col(f"{target.name}_reason").alias("reason"),
                col(f"{target.name}_count").alias("n_rows"),
            )
            for target in self._targets
        )
        return self._checked.select("raw_id", inline(array(*target_results)), "body")

    def tally(self, target: ParseTarget) -> Row:
        """Return `n_responses`, `n_bad`, `first_bad_raw_id` and `n_parsed` rows for `target`."""
        rejected_id = when(col(f"{target.name}_reason").isNotNull(), col("raw_id"))
        return self._checked.agg(
            count("*").alias("n_responses"),
            count(rejected_id).alias("n_bad"),
            F.min(rejected_id).alias("first_bad_raw_id"),
            zeroifnull(F.sum(f"{target.name}_count")).alias("n_parsed"),
        ).first()

    def rejects(self) -> DataFrame:
        """Return one row per rejected response and target, with the reason and original body."""
        return self.verdicts().filter(col("reason").isNotNull()).drop("n_rows")


def parse_responses(responses: DataFrame, *targets: ParseTarget) -> ParsedResponses:
    """Clean, parse and validate the successful responses in one pass for all `targets`."""
    return ParsedResponses(
        materialize(validate_responses(responses, *targets)), *targets
    )


def validate_responses(responses: DataFrame, *targets: ParseTarget) -> DataFrame:
    """Return one row per successful response in a batch or stream, with `body` only if rejected.

    Each target adds `<target>_rows` and `<target>_count`, or a `<target>_reason` on rejection.
    """
    schema = ITEM_FIELDS.format(
        comments=", ".join(target.comments_fields for target in targets)
    )
    documents = filter_ok_responses(responses).withColumn(
        "document", parse_document(clean_payload(col("body")), schema)
    )
    indexed_items = transform(
        coalesce("document.item", array()),
        lambda item, i: item.withField("position", i + 1),
    )
    validated = documents.select(
        "raw_id",
        "body",
        root_name(col("document")).alias("root"),
        indexed_items.alias("items"),
    )
    for target in targets:
        validated = _validate_target(validated, target)
    any_reason = coalesce(*(f"{target.name}_reason" for target in targets))
    rejected_body = when(any_reason.isNotNull(), col("body"))
    return validated.withColumn("body", rejected_body).drop("root", "items")


def _validate_target(documents: DataFrame, target: ParseTarget) -> DataFrame:
    selected_items = F.filter(
        "items", lambda item: target.keeps(null_to_empty(item["_type"]))
    )
    reason = when(col("root").isNull(), "bad_xml")
    for error_code, predicate in target.faults.items():
        reason = reason.when(exists("converted", predicate), error_code)
    rows = when(col(f"{target.name}_reason").isNull(), target.to_rows(col("converted")))
    return (
        documents.withColumn("converted", transform(selected_items, target.convert))
        .withColumn(f"{target.name}_reason", reason)
        .withColumn(f"{target.name}_rows", rows)
        .withColumn(
            f"{target.name}_count", zeroifnull(array_size(f"{target.name}_rows"))
        )
        .drop("converted")
    )


def parse_single_item_ratings(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse responses to single-item requests and return the ratings and the rejected responses.

    The item id comes from the URL. Bodies are parsed without cleaning, and all item types are kept.
    """

    def parse_rating(comment: Column) -> Column:
        return struct(
            null_to_empty(comment["_username"]).alias("user_name"),
            parse_number(comment["_rating"]).alias("rating"),
        )

    body = col("body")
    schema = f"item: array<struct<comments: struct<{COMMENT_FIELDS}>>>"
    comments = flatten(transform("document.item", _get_comments))
    reason = when(root_name(col("document")).isNull(), "bad_xml").when(
        exists("ratings", _is_field_null("rating")), "bad_rating"
    )
    is_rejected = col("reason").isNotNull()
    validated = materialize(
        filter_ok_responses(responses)
        .withColumn("item_id", parse_integer(url_parameter(col("url"), "id")))
        .dropna(subset="item_id")
        .withColumn(
            "document", parse_document(when(body.startswith("<"), body), schema)
        )
        .withColumn("ratings", transform(comments, parse_rating))
        .withColumn("reason", reason)
        .select(
            "raw_id",
            "item_id",
            "ratings",
            "reason",
            when(is_rejected, body).alias("body"),
        )
    )
    ratings = (
        validated.filter(~is_rejected)
        .select("raw_id", "item_id", posexplode("ratings"))
        .select("raw_id", (col("pos") + 1).alias("comment_pos"), "item_id", "col.*")
    )
    return ratings, validated.filter(is_rejected).select(
        "raw_id", "item_id", "reason", "body"
    )
