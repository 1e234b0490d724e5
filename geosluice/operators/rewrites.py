"""Check whether file modification times, which bookmarks rely on, reflect content changes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from geosluice.functions.paths import is_data_file
from geosluice.functions.times import truncate_to_seconds
from geosluice.operators.relational import Ordering, with_adjacent_value

_UPLOAD_ORDER = Ordering(
    "struct(delivery, file_id)", ["struct(delivery, shiftright(file_id, 16))"]
)


def classify_rewrites(uploads: DataFrame) -> DataFrame:
    """Compare each data file upload with the previous version at the same path.

    ``verdict`` is ``updated`` for changed content with a newer timestamp and ``repeated`` for
    unchanged content without one. The other two indicate problems: ``missed`` is changed content that
    an incremental run skips, and ``touched`` is unchanged content that an append run loads twice.
    """
    versions = uploads.filter(
        f"file_bytes IS NOT NULL AND {is_data_file('file_path')}"
    ).selectExpr(
        "file_id",
        "file_path",
        "delivery",
        f"struct({truncate_to_seconds('modified_at')} AS time, sha2(file_bytes, 256) AS digest) AS this",
    )
    version_pairs = with_adjacent_value(
        versions, ["file_path"], _UPLOAD_ORDER, "this", "earlier"
    )
    return version_pairs.filter("earlier IS NOT NULL").selectExpr(
        "file_id",
        "file_path",
        "delivery",
        "earlier.time AS previous_modified_at",
        "this.time AS modified_at",
        """if(this.digest = earlier.digest, if(this.time > earlier.time, 'touched', 'repeated'),
            if(this.time > earlier.time, 'updated', 'missed')) AS verdict""",
    )
