"""Write records as GeoParquet 1.1: WKB geometry, a bounding box per row, and ``geo`` metadata per file.

Spark's Parquet writer cannot add custom file metadata, so tasks write through Arrow.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from geosluice.functions.geometry import SHAPE_SCHEMA, bounding_box, in_degrees
from geosluice.functions.json_values import canonical_json, has_value
from geosluice.functions.sql import identifier, let
from geosluice.functions.wkb import WKB_TYPES, to_wkb
from geosluice.storage import StagingArea, make_location_resolver

BBOX_COLUMN = "_sdc_bbox"

_BBOX_FIELDS = {"xmin": "min_x", "ymin": "min_y", "xmax": "max_x", "ymax": "max_y"}


def as_geoparquet_rows(records: DataFrame) -> DataFrame:
    """Encode the ``geometry`` shape struct as WKB, add a bounding box, and serialize variants as JSON."""
    if dict(records.dtypes).get("geometry") != SHAPE_SCHEMA.replace(" ", ""):
        raise ValueError("GeoParquet needs the geometry column as it was decoded")
    bounds = ", ".join(f"'{name}', box.{bound}" for name, bound in _BBOX_FIELDS.items())
    bbox = let(
        "box",
        bounding_box("geometry"),
        f"if(box.vertex_count > 0, named_struct({bounds}), NULL)",
    )
    columns = {"geometry": to_wkb("geometry"), BBOX_COLUMN: F.expr(bbox)}
    for name, dtype in records.dtypes:
        text = canonical_json(identifier(name))
        if "variant" in dtype:
            columns[name] = F.expr(
                f"if({has_value(identifier(name))}, {text}, NULL)"
                if dtype == "variant"
                else text
            )
    return records.withColumns(columns)


def write_geoparquet(df: DataFrame, path: str, compression: str) -> None:
    """Write the output of :func:`as_geoparquet_rows`; an empty table produces one file with no rows.

    If any coordinate is outside the valid longitude/latitude range, all files declare an unknown CRS.
    Task retries are idempotent: each task reads a fixed partition of a staged table, writes a
    temporary file, and moves it to a deterministic name only once it is complete.
    """
    resolve_location = make_location_resolver(df.sparkSession, path)
    schema = to_arrow_schema(df.schema.toNullable())
    with StagingArea(df.sparkSession) as staging:
        staged_df = staging.stage(df)
        in_range = " AND ".join(
            in_degrees(f"{BBOX_COLUMN}.x{end}", f"{BBOX_COLUMN}.y{end}")
            for end in ("min", "max")
        )
        row_count, is_lon_lat = staged_df.selectExpr(
            "count(*)", f"bool_and({in_range}) IS NOT FALSE"
        ).first()

        def write_file(partition_id: int, batches: Iterable[pa.RecordBatch]) -> None:
            fs, folder = resolve_location()
            fs.create_dir(folder)
            temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
            type_codes = set()
            with pq.ParquetWriter(
                temp_path, schema, fs, compression=compression, store_schema=False
            ) as writer:
                for batch in batches:
                    writer.write_batch(batch.rename_columns(schema.names).cast(schema))
                    type_codes.update(
                        pc.binary_slice(
                            batch[schema.get_field_index("geometry")].drop_null(), 1, 5
                        )
                        .unique()
                        .to_pylist()
                    )
                writer.add_key_value_metadata(
                    {"geo": _geo_metadata(type_codes, is_lon_lat)}
                )
            fs.move(temp_path, f"{folder}/part-{partition_id:05d}.parquet")

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if (first_batch := next(batches, None)) is not None:
                write_file(
                    TaskContext.get().partitionId(), chain([first_batch], batches)
                )
            yield from ()

        if row_count:
            # Use positional column names, as Spark cannot pass a column to Python if its name contains a dot.
            renamed_df = staged_df.toDF(*(f"column_{i}" for i in range(len(schema))))
            renamed_df.mapInArrow(write_partition, "unused int").write.save(
                format="noop", mode="append"
            )
        else:
            write_file(0, [])


def _geo_metadata(type_codes: set[bytes], is_lon_lat: bool) -> str:
    codes = sorted(divmod(int.from_bytes(code, "little"), 1000) for code in type_codes)
    column_meta = {
        "encoding": "WKB",
        "geometry_types": [
            WKB_TYPES[base_type] + " Z" * has_z for has_z, base_type in codes
        ],
        "covering": {"bbox": {name: [BBOX_COLUMN, name] for name in _BBOX_FIELDS}},
    }
    # An omitted CRS means WGS 84 longitude/latitude; a null CRS means unknown.
    column_meta |= {} if is_lon_lat else {"crs": None}
    return json.dumps(
        {
            "version": "1.1.0",
            "primary_column": "geometry",
            "columns": {"geometry": column_meta},
        }
    )
