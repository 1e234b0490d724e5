"""File path parsing, normalization and glob matching."""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import product

from geosluice.functions.sql import is_one_of, literal

FORMAT_BY_SUFFIX = {
    "geojson": "geojson",
    "json": "geojson",
    "gpx": "gpx",
    "osm": "osm_xml",
    "pbf": "osm_pbf",
    "shp": "shapefile",
    "gpkg": "geopackage",
}
SIDECAR_SUFFIXES = ("shx", "dbf", "prj", "cpg")

_WILDCARDS = {"**/": "(?:.*/)?", "*": "[^/]*", "?": "[^/]"}


def file_name(path: str) -> str:
    """Return the path component after the last slash."""
    return f"substring_index({path}, '/', -1)"


def suffix(path: str) -> str:
    """Return the lowercase file extension without its dot, or an empty string if there is none."""
    return rf"lower(regexp_extract({path}, r'\.([^./]*)\z', 1))"


def strip_suffix(path: str) -> str:
    """Remove the file extension, leaving the base path a Shapefile shares with its sidecars."""
    return rf"regexp_replace({path}, r'\.[^./]*\z', '')"


def file_format(path: str) -> str:
    """Infer the format from the file extension, or return null if it is not a data file."""
    cases = " ".join(
        f"WHEN '{ext}' THEN '{fmt}'" for ext, fmt in FORMAT_BY_SUFFIX.items()
    )
    return f"CASE {suffix(path)} {cases} END"


def is_data_file(path: str) -> str:
    """Check whether the file extension belongs to a supported format."""
    return is_one_of(suffix(path), FORMAT_BY_SUFFIX)


def is_shapefile_part(path: str) -> str:
    """Check whether the file is a ``.shp`` or one of its sidecars."""
    return is_one_of(suffix(path), ("shp", *SIDECAR_SUFFIXES))


def bundle_key(path: str) -> str:
    """Return a key that groups a Shapefile with its sidecars; other files each get their own key."""
    return f"if({is_shapefile_part(path)}, {strip_suffix(path)}, {path})"


def normalize_path(path: str, base_folder: str) -> str:
    """Make local paths absolute and resolve ``.`` and ``..``; leave remote URLs unchanged."""
    absolute_path = (
        f"if(startswith({path}, '/'), {path}, {literal(base_folder + '/')} || {path})"
    )
    return f"""CASE
        WHEN {path} RLIKE '^(s3|gs|https?)://' THEN {path}
        WHEN startswith({path}, 'file://') THEN substr({path}, 8)
        ELSE aggregate(
            split({absolute_path}, '/'),
            cast(array() AS array<string>),
            (steps, step) -> CASE
                WHEN step IN ('', '.') THEN steps
                WHEN step = '..' THEN slice(steps, 1, greatest(size(steps) - 1, 0))
                ELSE array_append(steps, step) END,
            steps -> '/' || array_join(steps, '/')) END"""


def is_http_url(path: str) -> bool:
    """Check whether a glob or path (a plain string, not a SQL expression) is an HTTP(S) URL."""
    return path.startswith(("http://", "https://"))


def matches_any(path: str, globs: Iterable[str]) -> str:
    """Check whether the full path matches any of the globs.

    ``*`` and ``?`` match within one path segment, ``**/`` matches any number of folders, and all
    other characters match literally.
    """
    patterns = [
        "".join(
            _WILDCARDS.get(part) or re.escape(part)
            for part in re.split(r"(\*\*/|[*?])", glob)
        )
        for glob in globs
    ]
    pattern = r"(?s)\A(?:" + "|".join(patterns) + r")\z"
    return f"({path} RLIKE {literal(pattern)})" if patterns else "FALSE"


def case_variants(glob: str) -> list[str]:
    """Return all upper/lowercase variants of a glob. Use only for short globs, such as extensions."""
    return list(
        map("".join, product(*(sorted({char.lower(), char.upper()}) for char in glob)))
    )


def _glob_base_folder(glob: str) -> str:
    prefix = re.split(r"[*?]", glob)[0]
    return prefix[: prefix.rfind("/") + 1]


def _is_within(folder: str, parent: str) -> bool:
    """Check whether a recursive listing of ``parent`` would reach ``folder`` by that exact path."""
    segments = folder.removeprefix(parent).split("/")[:-1]
    return folder.startswith(parent) and {"", ".", ".."}.isdisjoint(segments)


def glob_folders(globs: Iterable[str]) -> list[str]:
    """Return the minimal set of folders covering all matches, slash-terminated or empty for the root."""
    folders = set(map(_glob_base_folder, globs))
    return sorted(
        f for f in folders if not any(_is_within(f, parent) for parent in folders - {f})
    )


def may_contain_matches(folder: str, globs: Iterable[str]) -> bool:
    """Check whether a folder, given with a trailing slash, could contain matches for the globs."""
    return any(
        (folder.startswith(_glob_base_folder(glob)) or glob.startswith(folder))
        and ("**/" in glob or folder.count("/") <= glob.count("/"))
        for glob in globs
    )


def formats_for_globs(globs: Iterable[str]) -> set[str]:
    """Return the formats the globs can match, to avoid building query plans for the others."""
    extensions = [glob.rpartition("/")[2].rpartition(".")[2].lower() for glob in globs]
    if any("*" in ext or "?" in ext for ext in extensions):
        return set(FORMAT_BY_SUFFIX.values())
    return {FORMAT_BY_SUFFIX[ext] for ext in extensions if ext in FORMAT_BY_SUFFIX}
