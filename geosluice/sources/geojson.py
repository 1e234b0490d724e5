"""GeoJSON files: one row per Feature."""

from __future__ import annotations

from pyspark.sql import DataFrame

from geosluice.functions.json_values import has_value, parse_strict
from geosluice.functions.sql import let
from geosluice.sources.documents import utf8_text

_FEATURE_FIELDS = "id: variant, properties: string, geometry: string"
_DOCUMENT_SCHEMA = f"struct<type: string, features: array<struct<{_FEATURE_FIELDS}>>, {_FEATURE_FIELDS}>"
_VARIANT_MEMBERS_SCHEMA = "properties variant, geometry variant"
_QUOTED_MEMBER_PATTERN = r'"(?:properties|geometry)"\s*:\s*"'
_PARSE_ERROR_MESSAGE = "not a complete GeoJSON FeatureCollection or Feature in UTF-8"


def _without_quoted_members(features: str, text: str) -> str:
    """Null out string-valued properties and geometry so quoted JSON is not mistaken for an object."""
    document = f"from_json({text}, 'features array<struct<{_VARIANT_MEMBERS_SCHEMA}>>, {_VARIANT_MEMBERS_SCHEMA}')"
    variants = let(
        "own",
        document,
        "coalesce(own.features, array(struct(own.properties, own.geometry)))",
    )
    members = (
        f"'{name}', if(schema_of_variant(typed.{name}) = 'STRING', NULL, feature.{name})"
        for name in ("properties", "geometry")
    )
    cleaned = f"zip_with(found, {variants}, (feature, typed) -> named_struct('id', feature.id, {', '.join(members)}))"
    return let(
        "found",
        features,
        f"if({text} RLIKE r'{_QUOTED_MEMBER_PATTERN}', {cleaned}, found)",
    )


def decode_geojson(files: DataFrame) -> DataFrame:
    """Explode each document into Features, keeping their members as JSON strings for downstream parsing."""
    validated = let(
        "document",
        parse_strict("text", _DOCUMENT_SCHEMA),
        """CASE WHEN document.type = 'FeatureCollection'
                AND forall(document.features, feature -> feature IS NOT NULL) THEN document.features
            WHEN document.type = 'Feature' AND document.features IS NULL THEN array(named_struct(
                'id', document.id, 'properties', document.properties, 'geometry', document.geometry)) END""",
    )
    features = let(
        "text",
        utf8_text("file_bytes"),
        f"coalesce({_without_quoted_members(validated, 'text')}, array(NULL))",
    )
    return files.selectExpr(
        "file", f"posexplode({features}) AS (position, feature)"
    ).selectExpr(
        "file",
        "position",
        "'geojson' AS driver",
        f"if({has_value('feature.id')}, to_json(feature.id), NULL) AS feature_id_json",
        "feature.properties AS properties_json",
        "feature.geometry AS geometry_json",
        f"if(feature IS NULL, '{_PARSE_ERROR_MESSAGE}', NULL) AS error",
    )
