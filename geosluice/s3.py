"""Connection settings for an S3-compatible store, shared by sources and targets."""

from __future__ import annotations

import os
import re
from dataclasses import dataclass, field

from pyarrow import fs
from pyspark.sql import SparkSession

# Maps each setting to its environment variable and its key in Hadoop's S3A connector.
_SETTING_NAMES = {
    "endpoint_url": ("S3_ENDPOINT_URL", "endpoint"),
    "access_key_id": ("S3_ACCESS_KEY_ID", "access.key"),
    "secret_access_key": ("S3_SECRET_ACCESS_KEY", "secret.key"),
}
_S3_URL_PATTERN = re.compile(r"(?s)s3a?://([^/]*)(.*)")


@dataclass(frozen=True)
class S3Settings:
    """S3 endpoint and credentials. Credentials are sent only with running tasks and omitted from ``repr``."""

    endpoint_url: str | None = None
    access_key_id: str | None = field(default=None, repr=False)
    secret_access_key: str | None = field(default=None, repr=False)

    @classmethod
    def of_session(cls, spark: SparkSession, path: str = "") -> S3Settings:
        """Read the session's ``fs.s3a`` settings, preferring per-bucket overrides for ``path``."""
        conf = spark._jsc.hadoopConfiguration()
        url_match = _S3_URL_PATTERN.fullmatch(path)
        prefix = f"fs.s3a.bucket.{url_match[1]}" if url_match else "fs.s3a"
        return cls(
            *(
                conf.get(f"{prefix}.{key}") or conf.get(f"fs.s3a.{key}") or None
                for _, key in _SETTING_NAMES.values()
            )
        )

    def completed(self, spark: SparkSession) -> S3Settings:
        """Return a copy with missing settings filled from the environment, falling back to the session."""
        session_settings = self.of_session(spark)
        return S3Settings(
            *(
                getattr(self, name)
                or os.environ.get(env_var)
                or getattr(session_settings, name)
                for name, (env_var, _) in _SETTING_NAMES.items()
            )
        )

    def file_system(self, bucket: str) -> fs.FileSystem:
        """Create a PyArrow S3 file system. Unset values fall back to the default AWS configuration."""
        return fs.S3FileSystem(
            access_key=self.access_key_id,
            secret_key=self.secret_access_key,
            endpoint_override=self.endpoint_url,
            region=None if self.endpoint_url else fs.resolve_s3_region(bucket),
        )

    def for_spark(self, spark: SparkSession, path: str) -> str:
        """Configure the S3A connector for the path's bucket, if needed, and return the path Spark should use."""
        if (
            not (url_match := _S3_URL_PATTERN.fullmatch(path))
            or (settings := self.completed(spark)) == S3Settings()
        ):
            return path
        options = {
            key: getattr(settings, name) for name, (_, key) in _SETTING_NAMES.items()
        }
        options["path.style.access"] = settings.endpoint_url and "true"
        for key, value in options.items():
            if value:
                spark._jsc.hadoopConfiguration().set(
                    f"fs.s3a.bucket.{url_match[1]}.{key}", value
                )
        return f"s3a://{url_match[1]}{url_match[2]}"
