"""Row-by-row reference implementations of the feature feed and GeoPackage jobs."""

import math
import re
from collections import Counter
from datetime import UTC, timedelta
from hashlib import md5
from itertools import groupby, pairwise

from tests.model import values as v
from tests.model.formats import read_gpkg_blob


def bag(row):
    return v.lowered(v.load(row.properties_json))


def geometry(row):
    return v.valid_geometry_or_none(v.load(row.geometry_json))


def state(row):
    return v.to_canonical_json(bag(row)), v.wkt(geometry(row))


def deduplicate_records(tables):
    latest_first = sorted(tables.geo_features, key=lambda row: -row.record_id)
    return list(
        {
            (row.source_path, row.modified_at, row.seq): row for row in latest_first
        }.values()
    )


def get_file_versions(tables):
    for path, rows in v.group_by(
        deduplicate_records(tables), lambda row: row.source_path
    ).items():
        yield path, sorted(v.group_by(rows, lambda row: row.modified_at).items())


def collect_property_values(tables):
    values_by_property = {}
    for row in tables.geo_features:
        for name, value in bag(row).items():
            values_by_property.setdefault((row.dataset, name), []).append(value)
    return values_by_property


def format_value_types(values):
    return ",".join(sorted({v.kind(value) for value in values} - {"null"}))


def category(value):
    return (value.strip(" ").lower() or None) if isinstance(value, str) else None


def normalize_properties(tables):
    return [
        (row.record_id, v.to_canonical_json(bag(row)), len(bag(row)))
        for row in tables.geo_features
    ]


def skip_fields(tables):
    for row in tables.geo_features:
        properties = {
            n: x
            for n, x in bag(row).items()
            if n not in ("temp_field", "note", "operator", "phone")
        }
        skipped_count = len(bag(row)) - len(properties)
        yield row.record_id, None, v.text(
            properties.pop("code", None)
        ), v.to_canonical_json(properties), skipped_count


def expose_typed_fields(tables):
    for row in tables.geo_features:
        properties = bag(row)
        raw = [
            properties.pop(name, None)
            for name in ("name", "capacity", "rating", "wheelchair")
        ]
        typed = [v.text(raw[0]), v.whole(raw[1]), v.number(raw[2])]
        typed.append(raw[3] if isinstance(raw[3], bool) else None)
        yield row.record_id, *typed, typed.count(None) - raw.count(
            None
        ), v.to_canonical_json(properties)


def flatten_records(tables):
    for row in tables.geo_features:
        cells = []
        for name, value in bag(row).items():
            values_by_suffix = (
                {f"__{k}": x for k, x in value.items()}
                if isinstance(value, dict)
                else {"": value}
            )
            cells += [
                (f"features__{name}{k}", v.text(x))
                for k, x in values_by_suffix.items()
                if x is not None
            ]
        yield from (
            (row.record_id, *cell) for cell in dict(sorted(cells, reverse=True)).items()
        )


def geometry_wkt(tables):
    for row in tables.geo_features:
        yield row.record_id, geometry(row) and geometry(row)["type"], v.wkt(
            geometry(row)
        )


def pieces(shape, name):
    if shape["type"] == "GeometryCollection":
        return [part for member in shape["geometries"] for part in pieces(member, name)]
    members = {name: [shape["coordinates"]], "Multi" + name: shape["coordinates"]}
    return [member for member in members.get(shape["type"], []) if member]


def validate_geometries(tables):
    for row in tables.geo_features:
        if (shape := geometry(row)) is None:
            is_missing = (
                row.geometry_json is None or row.geometry_json.strip() == "null"
            )
            yield row.record_id, "missing" if is_missing else "unreadable", None
            continue
        points, lines = v.get_positions(shape), pieces(shape, "LineString")
        rings = [ring for polygon in pieces(shape, "Polygon") for ring in polygon]
        checks = {
            "empty": not points,
            "too_few_points": any(len(x) < 2 for x in lines)
            or any(len(x) < 4 for x in rings),
            "open_ring": any(ring[0] != ring[-1] for ring in rings),
            "out_of_range": not all(v.is_valid_lon_lat(*point[:2]) for point in points),
            "ok": True,
        }
        yield row.record_id, next(status for status in checks if checks[status]), len(
            points
        )


def primary_key_audit(tables):
    latest_rows = [
        row for _, versions in get_file_versions(tables) for row in versions[-1][1]
    ]
    for dataset, rows in v.group_by(latest_rows, lambda row: row.dataset).items():
        key_field = "building_id" if dataset == "buildings" else "id"
        rows_by_key = v.group_by(rows, lambda row: v.text(bag(row).get(key_field)))
        missing_count = len(rows_by_key.pop(None, []))
        duplicate_count = sum(len(group) > 1 for group in rows_by_key.values())
        cross_file_count = sum(
            len({row.source_path for row in group}) > 1
            for group in rows_by_key.values()
        )
        yield dataset, len(rows), missing_count, len(
            rows_by_key
        ), duplicate_count, cross_file_count, not (missing_count or duplicate_count)


def feature_changes(tables):
    for path, versions in get_file_versions(tables):
        before = {}
        for modified_at, rows in versions:
            rows = sorted(
                (row for row in rows if row.feature_id is not None), key=lambda r: r.seq
            )
            after = {row.feature_id: state(row) for row in rows}
            for key in before | after:
                if key not in before or key not in after:
                    yield path, modified_at, key, (
                        "insert" if key in after else "delete"
                    ), None, None
                elif before[key] != after[key]:
                    yield path, modified_at, key, "update", *(
                        a != b for a, b in zip(before[key], after[key])
                    )
            before = after


def feature_history(tables):
    rows_with_id = [
        row for row in deduplicate_records(tables) if row.feature_id is not None
    ]
    rows_with_id.sort(key=lambda row: (row.modified_at, row.source_path, row.seq))
    for key, rows in v.group_by(
        rows_with_id, lambda row: (row.dataset, row.feature_id)
    ).items():
        states = {row.modified_at: state(row) for row in rows}
        starts = [next(times) for _, times in groupby(states, states.get)]
        yield from (
            (*key, start, end, *states[start])
            for start, end in pairwise([*starts, None])
        )


def schema_drift(tables):
    def infer_schema(rows):
        entries = v.group_by(
            (item for row in rows for item in bag(row).items()), lambda item: item[0]
        )
        return {
            name: format_value_types(value for _, value in items)
            for name, items in entries.items()
        }

    for path, versions in get_file_versions(tables):
        for (_, old_rows), (modified_at, new_rows) in pairwise(versions):
            old_schema = infer_schema(old_rows)
            new_schema = infer_schema(new_rows)
            for name in old_schema | new_schema:
                if old_schema.get(name) != new_schema.get(name):
                    change = (
                        "added"
                        if name not in old_schema
                        else "retyped" if name in new_schema else "removed"
                    )
                    yield path, modified_at, name, change, old_schema.get(
                        name
                    ), new_schema.get(name)


def infer_property_types(tables):
    for key, values in collect_property_values(tables).items():
        yield *key, len(values), values.count(None), format_value_types(
            values
        ), v.column_type(values)


def infer_nested_schema(tables):
    def visit(path, value):
        yield path, v.kind(value)
        if isinstance(value, dict):
            for name, member in value.items():
                yield from visit(f"{path}.{name}", member)
        elif isinstance(value, list):
            for element in value:
                yield from visit(f"{path}[]", element)

    value_counts, row_counts = Counter(), Counter()
    for row in tables.geo_features:
        occurrences = [
            (row.dataset, *typed_path)
            for item in bag(row).items()
            for typed_path in visit(*item)
        ]
        value_counts.update(occurrences)
        row_counts.update(set(occurrences))
    return [(*key, value_counts[key], row_counts[key]) for key in value_counts]


def property_name_variants(tables):
    spellings_by_property = {}
    for row in tables.geo_features:
        for name, spellings in v.group_by(
            bag(row) and v.load(row.properties_json), str.lower
        ).items():
            spellings_by_property.setdefault((row.dataset, name), []).append(spellings)
    for key, rows in spellings_by_property.items():
        counts = Counter(spelling for spellings in rows for spelling in spellings)
        yield *key, len(rows), len(counts), max(
            sorted(counts), key=counts.get
        ), counts.total() - len(rows)


def first_record_schema_check(tables):
    def infer_simple_type(value):
        return (
            "number"
            if isinstance(value, bool)
            else "any" if value is None else v.kind(value)
        )

    sorted_rows = sorted(
        tables.geo_features,
        key=lambda r: (r.source_path, r.modified_at, r.seq, r.record_id),
    )
    first_by_dataset = {row.dataset: row for row in reversed(sorted_rows)}
    for (dataset, name), values in collect_property_values(tables).items():
        first_properties = bag(first_by_dataset[dataset])
        declared_type = (
            infer_simple_type(first_properties[name])
            if name in first_properties
            else "undeclared"
        )
        types = [infer_simple_type(value) for value in values if value is not None]
        yield dataset, name, declared_type, len(types), sum(
            declared_type not in (t, "any") for t in types
        )


def map_derive_columns(tables):
    for row in tables.geo_features:
        amenity, capacity, height = map(bag(row).get, ("amenity", "capacity", "height"))
        if isinstance(capacity, str) and re.fullmatch("[0-9]{1,18}", capacity):
            capacity = int(capacity)
        height_ft = None if v.number(height) is None else height * 3.28084
        key = (
            None if row.feature_id is None else f"north:{row.dataset}:{row.feature_id}"
        )
        yield row.record_id, category(amenity), v.whole(capacity), height_ft, key


def map_filter_rows(tables):
    for row in tables.geo_features:
        rating, wheelchair = map(bag(row).get, ("rating", "wheelchair"))
        if row.dataset != "places" or (
            (v.number(rating) or 0) >= 4 and wheelchair is not False
        ):
            yield row.record_id, row.dataset, row.feature_id, v.to_canonical_json(
                bag(row)
            )


def map_route_tables(tables):
    for row in tables.geo_features:
        is_tall = (v.number(bag(row).get("levels")) or 0) >= 5
        routes = {
            "places": (
                ["poi", "cafes"] if bag(row).get("amenity") == "cafe" else ["poi"]
            ),
            "buildings": ["buildings_tall" if is_tall else "buildings_low"],
        }
        for table in routes.get(row.dataset, []):
            yield table, row.record_id, row.feature_id, v.to_canonical_json(bag(row))


def map_mask_hash(tables):
    for row in tables.geo_features:
        properties, masked_count = bag(row), 0
        contact = properties.get("contact")
        for parent, name in (
            (properties, "operator"),
            (contact, "phone"),
            (contact, "email"),
        ):
            if isinstance(parent, dict) and parent.get(name) is not None:
                parent[name] = md5(v.text(parent[name]).encode()).hexdigest()
                masked_count += 1
        yield row.record_id, v.to_canonical_json(properties), masked_count


def export_batches_jsonl(tables):
    for row in tables.geo_features:
        lineage = (
            row.source_path,
            v.get_file_name(row.source_path),
            v.truncate_to_seconds(row.modified_at),
        )
        yield row.record_id, row.dataset, *reversed(state(row)), *lineage


def export_by_tile(tables):
    def get_tile_id(row):
        points = v.get_positions(geometry(row)) if geometry(row) else []
        if not points or not all(v.is_valid_lon_lat(*point[:2]) for point in points):
            return "none"
        return "_".join(
            str(math.floor(min(p[axis] for p in points) / 10)) for axis in (0, 1)
        )

    for key, rows in v.group_by(
        deduplicate_records(tables), lambda row: (row.dataset, get_tile_id(row))
    ).items():
        yield *key, len(rows), len({row.source_path for row in rows}), min(
            r.record_id for r in rows
        )


def stream_upsert_features(tables):
    sorted_rows = sorted(
        tables.geo_features,
        key=lambda r: (r.modified_at, r.source_path, r.seq, r.record_id),
    )
    latest_by_key = {
        (row.dataset, row.feature_id): row
        for row in sorted_rows
        if row.feature_id is not None
    }
    for key, row in latest_by_key.items():
        yield *key, row.record_id, *reversed(
            state(row)
        ), row.source_path, v.truncate_to_seconds(row.modified_at)


def stream_export_features(tables):
    for row in {
        row._replace(record_id=None, received_at=None) for row in tables.geo_features
    }:
        properties = {
            name: x
            for name, x in bag(row).items()
            if name not in ("temp_field", "note", "name")
        }
        lineage = (
            row.dataset,
            row.source_path,
            v.truncate_to_seconds(row.modified_at),
            row.seq,
            row.feature_id,
        )
        yield *lineage, v.text(bag(row).get("name")), v.wkt(
            geometry(row)
        ), v.to_canonical_json(properties)


def stream_ingest_metrics(tables):
    daily_groups = v.group_by(
        tables.geo_features, lambda r: (r.dataset, r.received_at.astimezone(UTC).date())
    )
    for key, rows in daily_groups.items():
        lags = [row.received_at - row.modified_at for row in rows]
        yield (
            *key,
            len(rows),
            sum(lag > timedelta(hours=24) for lag in lags),
            max(lags) // timedelta(seconds=1),
            sum(row.feature_id is None for row in rows),
            sum(geometry(row) is None for row in rows),
        )


def iter_valid_layer_rows(tables):
    for row in tables.layer_rows:
        try:
            shape = read_gpkg_blob(row.geom_blob)
        except Exception:
            continue
        if shape:
            yield row, shape


def decode_gpkg_geometry(tables):
    return [
        (row.row_id, row.layer, row.fid, v.wkt(shape))
        for row, shape in iter_valid_layer_rows(tables)
    ]


def geometry_geojson(tables):
    return [
        (row.row_id, shape["type"], v.geojson(shape))
        for row, shape in iter_valid_layer_rows(tables)
    ]
