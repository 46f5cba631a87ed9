"""Strict XML parsing on top of `from_xml`.

On its own, `from_xml` ignores content after the root element, does not expose the root's name,
matches names case-insensitively, does not resolve declared entities, and returns markup as part of
an element's text. Preprocessing the XML works around this. External entities are never fetched.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    flatten,
    format_string,
    from_xml,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    transform,
    when,
)

CORRUPT_RECORD_FIELD = "_corrupt_record"
ROOT_NAME_FIELD = "_root_element"

READ_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_FIELD,
    "ignoreSurroundingSpaces": "false",
    # The default, _VALUE, would collide with the attribute `value`.
    "valueTag": "_text",
}

_XML_MISC = r"(?:\s++|(?><!--.*?-->)|(?><\?.*?\?>))*+"
_DOCTYPE = r"(?><!DOCTYPE[^\[>]*+(?:\[.*?\]\s*+)?>)?+"
_ATTRIBUTES = r"""(?:\s++[^\s=<>]++\s*+=\s*+(?:"[^"]*+"|'[^']*+'))*+\s*+"""
_WHOLE_DOCUMENT = (
    rf"(?s)\A(?:({_XML_MISC}{_DOCTYPE}{_XML_MISC})<([\p{{L}}_:][^\s/<>\"]*+)({_ATTRIBUTES})"
    rf"(?:/>|>(.*)</\2\s*+>){_XML_MISC}\z|.*)"
)
# Only the first and last tags are renamed, so a root that closes early causes a tag mismatch.
# Any other input leaves all capture groups empty, including the root name.
_RENAMED_ROOT = '$1<whole.$2 root_element="$2"$3>$4</whole.$2>'

_LITERAL = r"(?><!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>)"
_NAME = r"[^\s=<>/!?][^\s=<>/]*+"
_VALUE = r"""\s*+=\s*+(?:"[^"]*+"|'[^']*+')"""
_ENTITY = r"""<!ENTITY\s++([^\s%"'<>\\]++)\s++("[^"]*+"|'[^']*+')\s*+>"""
_INNER_TAG_PREFIX = "element.inside.text."

# Entities that exceed these depth or size limits stay unresolved, making the record corrupt.
MAX_ENTITY_DEPTH = 8
MAX_EXPANDED_BYTES = 1 << 26


def parse_document(text: Column, fields: str) -> Column:
    """Parse XML into a struct holding the root's child `fields` (DDL) and the root name.

    Fields whose names start with an underscore are attributes. Elements of type `array<string>`
    are read as text; pass them to `element_text`.
    """
    elements = "|".join(re.findall(r"\b([a-z]\w*):", fields)) or "(?!)"
    attributes = "|".join(re.findall(r"\b_(\w+):", fields)) or "(?!)"
    text_tags = "|".join(re.findall(r"\b([a-z]\w*): array<string>", fields)) or "(?!)"
    colliding_tag = rf"(?!(?:{elements})[\s/>])(?i:{elements})(?=[\s/>])"
    colliding_attr = (
        rf"(?!(?:{attributes})\s*+=)(?i:{attributes}|{ROOT_NAME_FIELD[1:]})(?=\s*+=)"
    )
    text_start_tag = rf"(?:{text_tags}){_ATTRIBUTES}>"
    needs_rewrite = (
        rf"<(?:{colliding_tag}|!ENTITY|{text_start_tag}[^<]*+<(?!/))|\s{colliding_attr}"
    )

    def normalize(xml: Column) -> Column:
        escaped = _escape_names(_expand_entities(xml), colliding_tag, colliding_attr)
        return when(
            xml.rlike(needs_rewrite), _mark_inner_tags(escaped, text_tags)
        ).otherwise(xml)

    # Bind the text to a lambda argument so it is evaluated once, however often it is referenced.
    text = transform(array(text), normalize)[0]
    schema = ", ".join(
        filter(
            None,
            [fields, f"{ROOT_NAME_FIELD}: string", f"{CORRUPT_RECORD_FIELD}: string"],
        )
    )
    rewritten_xml = regexp_replace(text, _WHOLE_DOCUMENT, _RENAMED_ROOT)
    return from_xml(rewritten_xml, f"struct<{schema}>", READ_OPTIONS)


def element_text(elements: Column) -> Column:
    """Concatenate the text content of parsed elements, including that of nested elements."""
    return regexp_replace(
        concat_ws("", elements), rf"</?{re.escape(_INNER_TAG_PREFIX)}[^>]*+>", ""
    )


def root_name(document: Column) -> Column:
    """Return a parsed document's root element name, or null if the XML was null or malformed."""
    return when(
        document[CORRUPT_RECORD_FIELD].isNull() & (document[ROOT_NAME_FIELD] != ""),
        document[ROOT_NAME_FIELD],
    )


def _expand_entities(xml: Column) -> Column:
    """Expand references to the entities declared in the DOCTYPE."""
    doctype = regexp_extract(xml, rf"(?s)\A{_XML_MISC}({_DOCTYPE})", 1)
    without_comments = regexp_replace(doctype, f"(?s){_LITERAL}", "")
    declarations = regexp_extract_all(without_comments, lit(_ENTITY), 0)

    def expand_entity(text: Column, declaration: Column) -> Column:
        name, quoted = (regexp_extract(declaration, _ENTITY, group) for group in (1, 2))
        value = quoted.substr(lit(2), length(quoted) - 2)
        # Escape quotes in plain text, since it may be substituted into an attribute value.
        escaped = regexp_replace(regexp_replace(value, '"', "&quot;"), "'", "&apos;")
        value = when(value.contains("<"), value).otherwise(escaped)
        reference = concat(lit(r"&\Q"), name, lit(r"\E;"))
        next_reference = format_string(
            rf"(?s)\G((?:[^<&]++|{_LITERAL}|(?!%1$s).)*+)%1$s", reference
        )
        replacement = concat(lit("$1"), regexp_replace(value, r"[\\$]", r"\\$0"))
        added_bytes = regexp_count(text, reference).cast("bigint") * octet_length(value)
        within_limit = octet_length(text) + added_bytes <= MAX_EXPANDED_BYTES
        return when(within_limit, regexp_replace(text, next_reference, replacement))

    passes = flatten(array_repeat(declarations, MAX_ENTITY_DEPTH))
    content = regexp_replace(xml, rf"(?s)\A({_XML_MISC})(?=<!DOCTYPE){_DOCTYPE}", "$1")
    expanded = when(size(declarations) > 0, aggregate(passes, content, expand_entity))
    return coalesce(expanded, xml)


def _escape_names(xml: Column, tag_pattern: str, attr_pattern: str) -> Column:
    """Escape matching tag and attribute names by doubling them, so no schema field matches."""
    xml = regexp_replace(xml, rf"(?s)({_LITERAL})|(</?)({tag_pattern})", "$1$2$3$3")
    attr_prefix = (
        rf"(?:<{_NAME}|\G(?<=[\"']))(?:\s++(?!{attr_pattern}){_NAME}{_VALUE})*+\s++"
    )
    return regexp_replace(
        xml,
        rf"(?s)({_LITERAL})|({attr_prefix})({attr_pattern})({_VALUE})",
        "$1$2$3$3$4",
    )


def _mark_inner_tags(xml: Column, text_tags: str) -> Column:
    """Prefix tags nested in text elements to distinguish them from escaped, tag-like text."""
    preceding = (
        rf"(?:<(?:{text_tags}){_ATTRIBUTES}>|\G(?!\A))(?:[^<]++|{_LITERAL})*+</?"
    )
    inner_tag = (
        rf"(?s)({preceding})(?!(?:{text_tags})[\s/>])({_NAME}){_ATTRIBUTES}(/?>)"
    )
    return regexp_replace(xml, inner_tag, f"$1{_INNER_TAG_PREFIX}$2$3")
