"""Build and query property maps, which hold JSON values with keys sorted in code point order."""

from __future__ import annotations

from collections.abc import Sequence

from geosluice.functions.json_values import canonical_json, parse_strict
from geosluice.functions.sql import is_one_of, let, literal

PROPERTY_MAP_TYPE = "map<string, variant>"
EMPTY_PROPERTY_MAP = f"cast(map() AS {PROPERTY_MAP_TYPE})"


def sorted_map(keys: str, values: str) -> str:
    """Build a key-sorted map from two parallel arrays, keeping the last value for duplicate keys."""
    sorted_keys = f"sort_array(transform({keys}, (name, place) -> struct(name AS name, place AS place)))"
    deduplicated = "filter(ordered, (item, at) -> item.name IS DISTINCT FROM get(ordered, at + 1).name)"
    map_expr = let(
        "listed",
        values,
        "map_from_arrays(kept.name, transform(kept, item -> listed[item.place]))",
    )
    return let("kept", let("ordered", sorted_keys, deduplicated), map_expr)


def raw_property_names(json: str) -> str:
    """Return a JSON object's distinct top-level keys in their original case; null for other input."""
    return f"array_distinct(map_keys({parse_strict(json, PROPERTY_MAP_TYPE)}))"


def parse_properties(json: str) -> str:
    """Parse a JSON object into a property map with lowercase keys; other input gives an empty map.

    Key casing varies between sources, so ``Name`` and ``NAME`` become one property. If a
    record has both, the last value is kept.
    """
    lowercase_keys = "transform(map_keys(written), name -> lower(name))"
    properties = let(
        "written",
        parse_strict(json, PROPERTY_MAP_TYPE),
        sorted_map(lowercase_keys, "map_values(written)"),
    )
    return f"coalesce({properties}, {EMPTY_PROPERTY_MAP})"


def canonical_properties(json: str) -> str:
    """Serialize the result of :func:`parse_properties` to canonical JSON."""
    return canonical_json(parse_properties(json))


def tag_map(tags: str) -> str:
    """Convert an array of ``(k, v)`` OSM tags to a map of strings, preserving case."""
    non_null_tags = f"filter({tags}, tag -> tag.k IS NOT NULL AND tag.v IS NOT NULL)"
    return f"coalesce({let('complete', non_null_tags, sorted_map('complete.k', 'complete.v'))}, map())"


def tag_value(tags: str, key: str) -> str:
    """Look up one :func:`tag_map` value without building the map."""
    matching_tags = (
        f"filter({tags}, tag -> tag.k = {literal(key)} AND tag.v IS NOT NULL)"
    )
    return f"try_element_at({matching_tags}, -1).v"


def get_property(properties: str, name: str) -> str:
    """Return the named property as a variant, or null if it is missing."""
    return f"{properties}[{literal(name)}]"


def drop_properties(properties: str, names: Sequence[str]) -> str:
    """Remove the named top-level properties from the map."""
    return (
        f"map_filter({properties}, (name, _) -> NOT {is_one_of('name', names)})"
        if names
        else properties
    )
