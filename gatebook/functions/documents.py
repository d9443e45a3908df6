"""Column functions for extracting fields from server-generated XML documents.

XML parsing dominates the cost of every job, and ``from_xml`` creates a parser for each row.
Nearly all events share one standard layout, so a regex fast path matches that layout in full,
proving the document is well-formed and capturing its fields in less than half the time.
All other documents fall back to ``from_xml``. Both paths produce the same result.

``from_xml`` matches names case-insensitively and returns nested elements as markup. The rare
documents this could affect are read with XPath after ``from_xml`` confirms they are well-formed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    concat,
    flatten,
    from_xml,
    get,
    lit,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    when,
    xpath_string,
)


@dataclass(frozen=True)
class EventField:
    """Selector for the first ``element`` in an event ``child`` whose name attribute is ``name``."""

    child: str
    name: str
    element: str = "value"


_CHILDREN = ("data", "action")
_ELEMENTS = ("value", "text")

# Predefined XML entities. The ampersand must come last to avoid double decoding.
_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'", "&amp;": "&"}

# Fast-path text. Java uses a lookup table for listed characters, but a method call per range.
_ASCII = (
    "["
    + re.escape("".join(c for c in map(chr, range(32, 127)) if c not in "<>&"))
    + "]"
)
_NON_CHARACTERS = r"\ufffe\uffff"
_NON_ASCII = rf"[^\x00-\x7f{_NON_CHARACTERS}]"
_TEXT = f"{_ASCII}*(?:(?:{'|'.join([_NON_ASCII, *_ENTITIES])}){_ASCII}*)*+"
_CDATA_TEXT = rf"[^\]&\x00-\x1f{_NON_CHARACTERS}]*"
_WHITESPACE = r"[ \t\r\n]*"
_PACKAGE = r'(?: package="\w+")?+'
_SEPARATOR = "\t"

# Content XML allows around the root element: whitespace, comments and processing instructions.
_MISC = r"(?:[ \t\r\n]|<!--.*?-->|<\?.*?\?>)*+"
_EMPTY_ROOT = rf"""(?s)\A{_MISC}<(?:[^<>"']++|"[^"]*+"|'[^']*+')++(?<=/)>{_MISC}\z"""
_ROOT_TAGS = rf"(?s)\A(?:({_MISC}<([^\s/>]++))(.*</\2)(\s*>{_MISC})\z|.*)"
_QUOTED = r""""[^"]*+"|'[^']*+'"""
_DTD_INTERNAL_SUBSET = rf"\[(?:<!--.*?-->|{_QUOTED}|[^\]])*+\]\s*+"
_PROLOG = rf"(?s)\A\ufeff?({_MISC})(?:<!DOCTYPE\s++\w(?:{_QUOTED}|[^<>\[])*+(?:{_DTD_INTERNAL_SUBSET})?>)?"

# Markup ``from_xml`` may misparse: names with uppercase or a prefix, or elements inside a value.
_XPATH_FALLBACK_PATTERN = "|".join(
    [
        r"(?s)<[a-z]*+[A-Z:]",
        r"\s[a-z]*+[A-Z:][\w:]*+\s*+=\s*+[\"']",
        r"<(?:value|text)\b[^<>]*+(?<!/)>(?:[^<]++|<!\[CDATA\[.*?\]\]>)*+<(?!/)",
    ]
)
# Markup that ``from_xml`` accepts but the XPath parser may reject, which would fail the job.
_UNSUPPORTED_MARKUP = (
    rf"<(?:{_QUOTED}|[\x00-\xff&&[^<>]])*+[^\x00-\xff]|<[\w.:-]{{1000}}"
)

_CORRUPT_RECORD_COLUMN = "_corrupt_record"
_XML_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_CHILD_ARRAY_TYPE = (
    "array<struct<_name: string, value: array<string>, text: array<string>>>"
)
_EVENT_SCHEMA = f"_name string, _timestamp string, data {_CHILD_ARRAY_TYPE}, action {_CHILD_ARRAY_TYPE}"
_TARGET_SCHEMA = "File array<struct<_name: string>>"


def extract_event_fields(document: Column, fields: Sequence[EventField]) -> Column:
    """Return an array of the event name, timestamp and field values, or null for unparseable XML.

    Entities and CDATA are decoded, whitespace is preserved, and elements nested in a value
    contribute their text. Missing nodes yield null and empty nodes yield an empty string. If the
    root is not ``event``, all nodes are treated as missing. DTDs are ignored and never fetched,
    so documents that use custom entities are unparseable.
    """

    def strip_marker(capture: Column) -> Column:
        return when(capture != "", substr(capture, lit(2)))

    def resolve_values(captures: Column) -> Column:
        regex_matched = captures[0] != ""
        return when(regex_matched, transform(captures, strip_marker)).otherwise(parsed)

    parsed = _evaluate_once(
        _strip_prolog(document), lambda xml: _extract_with_xml_parser(xml, fields)
    )
    return _evaluate_once(_extract_with_regex(document, fields), resolve_values)


def may_be_event(document: Column, event_names: Sequence[str]) -> Column:
    """Return false only if the document is clearly another event. A cheap pre-parse filter."""
    return ~document.rlike(rf'\A<event name="(?!(?:{"|".join(event_names)})")\w*"')


def starts_with_event_field(
    document: Column, event_name: str, field: EventField, text: str
) -> Column:
    """Check whether the named event starts with this field and text. A cheap pre-parse filter."""
    node = (
        f'<{field.child} name="{field.name}"><{field.element}>{text}</{field.element}>'
    )
    return document.rlike(rf'\A<event name="{event_name}"[^<]*{re.escape(node)}')


def target_file_name(document: Column) -> Column:
    """Return a capture target's output file name, or null for other target types or invalid XML."""
    document = _strip_prolog(document)
    target = _parse_xml_strict(document, _TARGET_SCHEMA)
    is_file_target = _is_well_formed(target) & _has_root(document, "EventFileTarget")
    return when(is_file_target, get(array_compact(target["File"]["_name"]), 0))


def _extract_with_regex(document: Column, fields: Sequence[EventField]) -> Column:
    """Extract the values of a standard-layout event, each prefixed with one marker character.

    Missing nodes have no marker. If the layout does not match, no value has a marker.
    """
    children_pattern = "|".join(
        _build_child_pattern(child, fields) for child in _CHILDREN
    )
    event_pattern = (
        rf'<event name=(?<name>"\w+)"{_PACKAGE}(?: timestamp=(?<time>"[\w:.-]*)")?+>{_WHITESPACE}'
        rf"(?:(?:{children_pattern}){_WHITESPACE})*+</event>"
    )
    field_refs = [
        f"${{marker{n}}}${{text{n}}}${{cdata{n}}}" for n in range(len(fields))
    ]
    replacement = _SEPARATOR.join(["${name}", "${time}", *field_refs])
    delimited = regexp_replace(
        document, rf"(?s)\A(?:{event_pattern}\z|.*)", replacement
    )
    return split(_evaluate_once(delimited, _decode_entities), _SEPARATOR)


def _build_child_pattern(child: str, fields: Sequence[EventField]) -> str:
    """Build the regex for a child element with no comments, numeric references or extra nesting."""

    def build_element(
        tag: str, opening: str = "<", text: str = _TEXT, cdata: str = _CDATA_TEXT
    ) -> str:
        return rf"{opening}{tag}(?:>{text}</{tag}>|/>|><!\[CDATA\[{cdata}\]\]></{tag}>){_WHITESPACE}"

    def build_branch(name: str, **required: str) -> str:
        elements = [
            required.get(tag, f"(?:{build_element(tag)})?+") for tag in _ELEMENTS
        ]
        return f'{name}"{_PACKAGE}>{_WHITESPACE}{"".join(elements)}'

    def build_capturing_branch(n: int, field: EventField) -> str:
        # The self-referencing group matches only once, so duplicates cannot overwrite the capture.
        marker = rf"(?<marker{n}>(?!\k<marker{n}>)<)"
        text = f"(?<text{n}>{_TEXT})"
        cdata = f"(?<cdata{n}>{_CDATA_TEXT})"
        return build_branch(
            field.name,
            **{field.element: build_element(field.element, marker, text, cdata)},
        )

    field_branches = [
        build_capturing_branch(n, field)
        for n, field in enumerate(fields)
        if field.child == child
    ]
    fallback_branch = build_branch(r"\w+")
    return (
        f'<{child} name="(?:{"|".join([*field_branches, fallback_branch])})</{child}>'
    )


def _decode_entities(text: Column) -> Column:
    decoded = text
    for entity, character in _ENTITIES.items():
        decoded = replace(decoded, lit(entity), lit(character))
    return when(text.contains("&"), decoded).otherwise(text)


def _extract_with_xml_parser(document: Column, fields: Sequence[EventField]) -> Column:
    paths = lit([f"{field.child}/{field.name}/{field.element}" for field in fields])

    def get_first_value(event: Column, path: Column) -> Column:
        children = when(path[0] == "data", event["data"]).otherwise(event["action"])
        matches = F.filter(children, lambda child: child["_name"] == path[1])
        values = when(path[2] == "value", matches["value"]).otherwise(matches["text"])
        return get(flatten(array_compact(values)), 0)

    def extract_values(event: Column) -> Column:
        split_paths = transform(paths, lambda path: split(path, "/"))
        attributes = array(event["_name"], event["_timestamp"])
        return concat(
            attributes,
            transform(split_paths, lambda path: get_first_value(event, path)),
        )

    def extract_if_well_formed(parsed: Column) -> Column:
        event = when(_has_root(document, "event"), parsed)
        use_xpath = document.rlike(_XPATH_FALLBACK_PATTERN) & ~document.rlike(
            _UNSUPPORTED_MARKUP
        )
        values = when(use_xpath, _extract_with_xpath(document, fields)).otherwise(
            _evaluate_once(event, extract_values)
        )
        return when(_is_well_formed(parsed), values)

    return _evaluate_once(
        _parse_xml_strict(document, _EVENT_SCHEMA), extract_if_well_formed
    )


def _extract_with_xpath(document: Column, fields: Sequence[EventField]) -> Column:
    """Extract values with XPath. It has no null, so a count prefix (0 or 1) marks presence."""
    field_paths = [
        f'{field.child}[@name="{field.name}"]/{field.element}' for field in fields
    ]
    nodes = [f"(/event/{path})[1]" for path in ("@name", "@timestamp", *field_paths)]
    prefixed = [
        xpath_string(document, lit(f"concat(count({node}), {node})")) for node in nodes
    ]
    return transform(
        array(*prefixed), lambda text: when(text.startswith("1"), substr(text, lit(2)))
    )


def _strip_prolog(document: Column) -> Column:
    """Remove the byte order mark and DOCTYPE declaration, if present."""
    return regexp_replace(document, _PROLOG, "$1")


def _parse_xml_strict(document: Column, schema: str) -> Column:
    """Parse with ``from_xml``, also rejecting noncharacters and content after the root element.

    ``from_xml`` stops at the end of the first element. Renaming the outermost opening and closing
    tags forces it to read the whole document, so concatenated events are treated as malformed.
    """
    renamed = regexp_replace(document, _ROOT_TAGS, "$1.root$3.root$4")
    normalized = when(document.rlike(_EMPTY_ROOT), document).otherwise(renamed)
    validated = when(~document.rlike(f"[{_NON_CHARACTERS}]"), normalized)
    return from_xml(
        validated, f"{schema}, {_CORRUPT_RECORD_COLUMN} string", _XML_OPTIONS
    )


def _is_well_formed(parsed: Column) -> Column:
    return parsed.isNotNull() & parsed[_CORRUPT_RECORD_COLUMN].isNull()


def _has_root(document: Column, name: str) -> Column:
    return document.rlike(rf"(?s)\A{_MISC}<{name}[\s/>]")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often it is referenced."""
    return transform(array(value), func)[0]
