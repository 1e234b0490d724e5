"""Reference implementations of the jobs over the uploads table, processing files sequentially."""

from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cache
from hashlib import md5
from itertools import pairwise
from types import SimpleNamespace

import numpy as np

from tests.model import values as v
from tests.model.formats import READERS

SIDECAR_SUFFIXES = ("shx", "dbf", "prj", "cpg")
PLACE_GLOBS = ("places/**/*.geojson", "places/**/*.json")
STATION_GLOBS = ("stations/**/*.shp", "stations/**/*.SHP")
TRACE_GLOB = "traces/**/*.gpx"


@dataclass
class File:
    path: str
    time: datetime
    features: list | None

    @property
    def name(self):
        return v.get_file_name(self.path)

    @property
    def suffix(self):
        return v.get_file_suffix(self.path)


@cache
def decode(suffix, *contents):
    try:
        return list(READERS[suffix](*contents))
    except Exception:
        return None


def store(tables, *globs, after=float("inf")):
    uploads = sorted(tables.geo_files, key=lambda row: (row.delivery, row.file_id))
    latest = {row.file_path: row for row in uploads if row.delivery <= after}
    current = {
        path: row for path, row in sorted(latest.items()) if row.file_bytes is not None
    }
    contents = {
        (p.rpartition(".")[0], v.get_file_suffix(p)): current[p].file_bytes
        for p in reversed(current)
    }
    files = []
    for path, row in current.items():
        if not globs or any(v.matches_glob(glob, path) for glob in globs):
            suffix = v.get_file_suffix(path)
            stem = path.rpartition(".")[0]
            sidecars = (
                [contents.get((stem, "dbf")), contents.get((stem, "cpg"))]
                if suffix == "shp"
                else []
            )
            features = decode(suffix, row.file_bytes, *sidecars)
            files.append(File(path, v.truncate_to_seconds(row.modified_at), features))
    return files


def records(files):
    return [(file, feature) for file in files for feature in file.features or []]


def rest(feature, *moved):
    return v.to_canonical_json(
        {name: x for name, x in feature.properties.items() if name not in moved}
    )


def build_record_row(file, feature, format_geometry=v.wkt, moved=()):
    lineage = (file.path, feature.driver, file.name, file.time)
    return (format_geometry(feature.geometry), rest(feature, *moved), *lineage)


def build_place_row(file, feature):
    promoted = ("id", "amenity", "name")
    fields = feature.own | feature.properties
    return (
        *(v.text(fields.get(name)) for name in promoted),
        *build_record_row(file, feature, moved=promoted),
    )


def build_mixed_row(file, feature):
    osm_fields = (
        v.text(feature.own[n]) if "type" in feature.own else None
        for n in ("id", "type", "members")
    )
    return (
        *osm_fields,
        *build_record_row(file, feature)[:4],
        feature.layer,
        file.name,
        file.time,
    )


def sync_geojson_places(tables):
    return [build_place_row(*record) for record in records(store(tables, *PLACE_GLOBS))]


def sync_geojson_buildings(tables):
    excluded = ("building_id", "height", "levels", "uses", "temp_field")
    for file, feature in records(store(tables, "buildings/**/*.geojson")):
        key, height, levels, uses, _ = map(feature.properties.get, excluded)
        if not isinstance(uses, list) or not all(isinstance(use, str) for use in uses):
            uses = None
        yield v.whole(key), v.number(height), v.whole(levels), uses, *build_record_row(
            file, feature, moved=excluded
        )


def sync_shapefile_stations(tables):
    promoted = ("name", "line")
    for file, feature in records(store(tables, *STATION_GLOBS)):
        yield *map(feature.properties.get, promoted), *build_record_row(
            file, feature, moved=promoted
        )


def sync_shapefile_parcels(tables):
    excluded = ("parcel_no", "area_m2", "temp_field")
    for file, feature in records(store(tables, "parcels/**/*.shp")):
        parcel_no, area, _ = map(feature.properties.get, excluded)
        yield v.whole(parcel_no), v.number(area), *build_record_row(
            file, feature, v.geojson, excluded
        )


def sync_gpx_traces(tables):
    return [
        build_record_row(*record, v.geojson)
        for record in records(store(tables, TRACE_GLOB))
    ]


def sync_osm_xml(tables, glob="osm/**/*.osm"):
    for file, feature in records(store(tables, glob)):
        *osm_fields, geometry = build_mixed_row(file, feature)[:4]
        lineage = (file.path, file.name, file.time)
        yield *osm_fields, feature.properties.get("name"), geometry, rest(
            feature, "name"
        ), *lineage


def sync_osm_pbf(tables):
    return sync_osm_xml(tables, "osm/**/*.pbf")


def sync_geopackage_layers(tables):
    promoted = ("fid", "status")
    for file, feature in records(store(tables, "assets/**/*.gpkg")):
        base_fields = build_record_row(file, feature, moved=promoted)[:4]
        yield *map(
            feature.properties.get, promoted
        ), *base_fields, feature.layer, file.name, file.time


def sync_mixed_folder(tables):
    return [build_mixed_row(*record) for record in records(store(tables, "inbox/**/*"))]


def sync_mapped_flattened(tables):
    for file, feature in records(store(tables, *PLACE_GLOBS)):
        key, amenity, _, geometry, *_ = build_place_row(file, feature)
        operator, contact = map(feature.properties.get, ("operator", "contact"))
        operator_hash = (
            None if operator is None else md5(v.text(operator).encode()).hexdigest()
        )
        phone = v.text(contact.get("phone")) if isinstance(contact, dict) else None
        if category := (amenity or "").strip(" ").lower():
            yield "poi", key, category, geometry, operator_hash, phone, file.path


def sync_selected_catalog(tables):
    for key, amenity, _, geometry, *_, modified_at in sync_geojson_places(tables):
        yield "places", key, amenity, geometry, None, None, None, modified_at
    for name, line, _, features, *_, modified_at in sync_shapefile_stations(tables):
        yield "stations", None, None, None, name, line, features, modified_at


def deliveries(tables):
    return sorted({row.delivery for row in tables.geo_files})


def simulate_incremental_runs(tables, *globs):
    bookmarks = {}
    for delivery in deliveries(tables):
        valid_files = [
            file
            for file in store(tables, *globs, after=delivery)
            if file.features is not None
        ]
        changed_files = [
            file
            for file in valid_files
            if file.name not in bookmarks or file.time > bookmarks[file.name]
        ]
        changed_files.sort(key=lambda file: (file.time, file.path))
        bookmarks |= {file.name: file.time for file in changed_files}
        yield from ((delivery, *record) for record in records(changed_files))


def sync_incremental(tables):
    return [
        (delivery, *build_mixed_row(*record))
        for delivery, *record in simulate_incremental_runs(tables)
    ]


def sync_upsert_by_key(tables):
    rows = [
        (*build_place_row(*record), delivery)
        for delivery, *record in simulate_incremental_runs(tables, *PLACE_GLOBS)
    ]
    return {row[0]: row for row in rows if row[0] is not None}.values()


def sync_replace_changed_files(tables):
    loaded = {}
    for delivery in deliveries(tables):
        files = store(tables, TRACE_GLOB, after=delivery)
        loaded = {file.path: loaded[file.path] for file in files if file.path in loaded}
        for file in files:
            is_newer = file.path not in loaded or file.time > loaded[file.path][1].time
            if is_newer and file.features is not None:
                loaded[file.path] = (delivery, file)
    for delivery, file in loaded.values():
        yield from (
            (delivery, *build_record_row(file, feature, v.geojson))
            for feature in file.features
        )


def sync_changed_sidecars(tables):
    uploads, loaded = SimpleNamespace(geo_files=tables.shapefile_uploads), {}
    for delivery in deliveries(uploads):
        files = store(uploads, after=delivery)
        by_stem = v.group_by(reversed(files), lambda file: file.path.rpartition(".")[0])
        loaded = {file.path: loaded[file.path] for file in files if file.path in loaded}
        for file in files:
            mtimes = {
                p.suffix: p.time
                for p in by_stem[file.path.rpartition(".")[0]]
                if p.suffix in ("shp", "dbf", "cpg")
            }
            saved_mtimes = loaded[file.path][0] if file.path in loaded else {}
            changed_suffixes = (mtimes.keys() ^ saved_mtimes.keys()) | {
                suffix
                for suffix in mtimes
                if suffix in saved_mtimes and mtimes[suffix] > saved_mtimes[suffix]
            }
            if changed_suffixes and file.features is not None:
                loaded[file.path] = (
                    mtimes,
                    delivery,
                    ",".join(sorted(changed_suffixes)),
                    file,
                )
    for _, *load_metadata, file in loaded.values():
        yield from (
            (*load_metadata, *build_record_row(file, feature))
            for feature in file.features
        )


def sync_full_refresh(tables):
    return [
        (2, *build_record_row(*record, v.geojson))
        for record in records(store(tables, "zones/**/*"))
    ]


def sync_restart_after_failure(tables):
    for file in store(tables, "inbox/**/*"):
        if file.features is not None:
            yield file.path, "loaded", len(file.features), file.time
        elif file.suffix in READERS:
            yield file.path, "set_aside", 0, None


def resolve_dataset_specs(tables):
    seen_names = set()
    for row in sorted(tables.dataset_specs, key=lambda row: row.spec_id):
        globs = [glob for glob in row.paths if glob is not None]
        files = store(tables, *globs) if globs else []
        name = row.dataset or (files[0].name.rsplit(".", 1)[0] if files else None)
        if files:
            status = "duplicate_name" if name in seen_names else "ok"
            seen_names.add(name)
        else:
            status = "no_files" if globs else "no_paths"
        primary_keys, exposed, skipped = (
            [field.lower() for field in fields or [] if field is not None]
            for fields in (row.primary_keys, row.expose_fields, row.skip_fields)
        )
        yield SimpleNamespace(
            spec_id=row.spec_id,
            name=name,
            status=status,
            files=files,
            keys=primary_keys,
            skipped=skipped,
            promoted={*primary_keys, *exposed} - {"geometry", "features", "metadata"},
            as_wkt=row.geometry_format in (None, "wkt"),
        )


def register_datasets(tables):
    for spec in resolve_dataset_specs(tables):
        geometry_format = "wkt" if spec.as_wkt else "geojson"
        yield spec.spec_id, spec.name, spec.status, len(
            spec.files
        ), geometry_format, ",".join(spec.keys)


def split_properties(feature, spec):
    if feature.driver is None:
        skipped, to_promote, native_fields = (
            [],
            spec.promoted - set(feature.own),
            feature.own,
        )
    elif feature.driver.startswith("gpx"):
        skipped, to_promote, native_fields = [], set(), {}
    else:
        skipped, to_promote, native_fields = (
            spec.skipped,
            spec.promoted,
            feature.own if "id" in spec.promoted else {},
        )
    promoted = {
        n: value
        for n, value in feature.properties.items()
        if n in to_promote and n not in skipped
    }
    return native_fields | promoted, rest(feature, *skipped, *to_promote)


def sync_all_datasets(tables, should_read=lambda dataset, file: True):
    for spec in resolve_dataset_specs(tables):
        files = [
            file
            for file in spec.files
            if spec.status == "ok" and should_read(spec.name, file)
        ]
        for file, feature in records(files):
            promoted, remaining_json = split_properties(feature, spec)
            geometry = (v.wkt if spec.as_wkt else v.geojson)(feature.geometry)
            yield spec.name, v.to_canonical_json(
                promoted
            ), geometry, remaining_json, *build_mixed_row(file, feature)[5:]


def convert_to_geoparquet(tables):
    for spec in resolve_dataset_specs(tables):
        for file, feature in records(spec.files if spec.status == "ok" else []):
            points = v.get_positions(feature.geometry) if feature.geometry else []
            bbox = (
                agg((float(p[axis]) for p in points), default=None)
                for agg in (min, max)
                for axis in (0, 1)
            )
            wkb_hex = feature.geometry and v.wkb(feature.geometry).hex().upper()
            yield spec.name, wkb_hex, *bbox, split_properties(feature, spec)[
                1
            ], file.path, feature.layer


def join_points_to_areas(tables):
    spatial_records = [
        (file, f)
        for file, f in records(store(tables))
        if f.geometry and v.get_positions(f.geometry)
    ]
    areas = [
        (file, f)
        for file, f in spatial_records
        if f.geometry["type"] in ("Polygon", "MultiPolygon")
    ]
    mins, maxs = (
        np.reshape(
            [agg(v.get_positions(f.geometry), axis=0)[:2] for _, f in areas], (-1, 2)
        )
        for agg in (np.min, np.max)
    )
    for file, feature in spatial_records:
        if feature.geometry["type"] != "Point":
            continue
        point, matches = feature.geometry["coordinates"][:2], []
        for area_file, area in (
            areas[i]
            for i in np.flatnonzero(((mins <= point) & (maxs >= point)).all(axis=1))
        ):
            polygons = area.geometry["coordinates"]
            if any(
                v.covers(rings, point)
                for rings in (
                    [polygons] if area.geometry["type"] == "Polygon" else polygons
                )
            ):
                matches.append((area_file.path, area.layer, rest(area)))
        yield from (
            (file.path, v.wkt(feature.geometry), rest(feature), *area)
            for area in matches or [(None,) * 3]
        )


def sync_from_saved_state(tables):
    bookmarks = {}
    for row in tables.bookmarks:
        try:
            bookmark = datetime.fromisoformat(row.bookmark)
        except (TypeError, ValueError):
            continue
        bookmark = bookmark.replace(tzinfo=bookmark.tzinfo or UTC)
        bookmarks.setdefault((row.dataset, row.file_name), []).append(bookmark)
    return sync_all_datasets(
        tables,
        lambda dataset, file: all(
            file.time > b for b in bookmarks.get((dataset, file.name), [])
        ),
    )


def discover_catalog(tables):
    for spec in resolve_dataset_specs(tables):
        if spec.status != "ok":
            continue
        features = [feature for _, feature in records(spec.files)]
        promoted = [split_properties(feature, spec)[0] for feature in features]
        schema = {
            name: v.column_type(row.get(name) for row in promoted)
            for name in spec.promoted
        }
        if any(feature.driver is None for feature in features):
            schema.update(id="string", type="string", members="array")
        schema.update(geometry="string" if spec.as_wkt else "object", features="object")
        schema.update(
            metadata="object", _sdc_filename="string", _sdc_last_modified="timestamp"
        )
        for name, column_type in schema.items():
            yield spec.name, name, column_type, name in spec.keys, name == "_sdc_last_modified"


def validate_files(tables):
    files = store(tables)
    shapefile_stems = {
        file.path.rpartition(".")[0] for file in files if file.suffix == "shp"
    }
    for file in files:
        if file.features is not None:
            null_geometry_count = sum(
                feature.geometry is None for feature in file.features
            )
            yield file.path, file.suffix, "ok", len(file.features), null_geometry_count
            continue
        status = "damaged" if file.suffix in READERS else "unsupported"
        if file.suffix in SIDECAR_SUFFIXES:
            status = (
                "sidecar"
                if file.path.rpartition(".")[0] in shapefile_stems
                else "orphan"
            )
        yield file.path, file.suffix, status, None, None


def amenity_summary(tables):
    for amenity, rows in v.group_by(
        sync_geojson_places(tables), lambda row: row[1]
    ).items():
        min_id = min((row[0] for row in rows if row[0] is not None), default=None)
        geometries = [
            row[3] for row in rows if min_id is not None and row[0] == min_id and row[3]
        ]
        yield amenity, len(rows), len({row[5] for row in rows}), min_id, min(
            geometries, default=None
        )


def source_extents(tables):
    for file in store(tables):
        feature_positions = [
            v.get_positions(f.geometry) for f in file.features or [] if f.geometry
        ]
        if points := [point for positions in feature_positions for point in positions]:
            xs, ys = ([float(point[axis]) for point in points] for axis in (0, 1))
            bbox = (min(xs), min(ys), max(xs), max(ys))
            yield file.path, sum(map(bool, feature_positions)), len(points), *bbox, all(
                map(v.is_valid_lon_lat, xs, ys)
            )


def gpx_track_summary(tables):
    for file in store(tables):
        if file.suffix == "gpx" and file.features is not None:
            tracks = [
                feature for feature in file.features if feature.driver == "gpx_track"
            ]
            elevations = [
                [e for e in t.properties["elevations"] if e is not None] for t in tracks
            ]
            yield (
                file.path,
                len(file.features) - len(tracks),
                len(tracks),
                sum(len(track.properties["elevations"]) for track in tracks),
                sum(
                    (
                        v.length_m(v.get_positions(t.geometry))
                        for t in tracks
                        if t.geometry
                    ),
                    0.0,
                ),
                sum(
                    (
                        max(b - a, 0)
                        for segment in elevations
                        for a, b in pairwise(segment)
                    ),
                    0.0,
                ),
                max(
                    (elevation for segment in elevations for elevation in segment),
                    default=None,
                ),
            )


def osm_node_edit_info(tables):
    for file, feature in records(store(tables)):
        if feature.edit:
            yield file.path, int(feature.own["id"]), *feature.geometry[
                "coordinates"
            ], *feature.edit


def stream_landing_files(tables):
    for row in tables.geo_files:
        if v.get_file_suffix(row.file_path) != "shp":
            features = decode(v.get_file_suffix(row.file_path), row.file_bytes)
            file = File(row.file_path, v.truncate_to_seconds(row.modified_at), features)
            yield from (
                (row.file_id, *build_mixed_row(*record)) for record in records([file])
            )
