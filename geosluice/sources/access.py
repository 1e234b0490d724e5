"""How a task reaches a file by its address: through Arrow's file systems, or over HTTP."""

from __future__ import annotations

import posixpath
import re
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from email.utils import mktime_tz, parsedate_tz
from http import HTTPStatus
from urllib.error import HTTPError
from urllib.request import Request, urlopen
from urllib.response import addinfourl

import pyarrow as pa
from pyarrow import fs

from geosluice.functions.paths import is_http_url
from geosluice.s3 import S3Settings

URL = re.compile(r"(?s)([a-z][a-z0-9]+):(?=/)(?://([^/]*))?(.*)")

_TIMEOUT_SECONDS = 120
_SKIP_CHUNK_BYTES = 1 << 20
# Servers in front of a bucket answer "forbidden" for a name that it does not hold.
_MISSING_FILE_STATUSES = (HTTPStatus.FORBIDDEN, HTTPStatus.NOT_FOUND, HTTPStatus.GONE)


@dataclass(frozen=True)
class Transport:
    """The two ways out of a task. Replace them to add a proxy, a login or an offline copy."""

    bucket: Callable[[S3Settings, str], fs.FileSystem] = S3Settings.file_system
    web: Callable[..., addinfourl] = urlopen


class FileClient:
    """Access by a listing's paths. Each task makes its own connection per bucket or host."""

    def __init__(self, root: str, s3: S3Settings, transport: Transport) -> None:
        self._root = root
        self._s3 = s3
        self._transport = transport
        self._connections: dict[tuple[str, str], tuple[fs.FileSystem, str]] = {}

    def __reduce__(self) -> tuple:
        return FileClient, (self._root, self._s3, self._transport)

    def is_folder(self, path: str) -> bool:
        """Whether there is such a folder."""
        system, inner = self._locate(path)
        return system.get_file_info(inner).type == fs.FileType.Directory

    def entries(self, folder: str) -> Iterator[dict]:
        """What lies directly in a folder, which is given with its closing slash."""
        system, inner = self._locate(folder)
        for info in system.get_file_info(fs.FileSelector(inner, allow_not_found=True)):
            path = folder + info.base_name
            if info.type == fs.FileType.Directory:
                yield {"file_path": path + "/", "is_folder": True}
            elif info.is_file:
                yield {
                    "file_path": path,
                    "modified_ns": info.mtime_ns,
                    "size_bytes": info.size,
                }

    def web_entry(self, address: str) -> dict | None:
        """The file at a web address, if there is one. Without a stated time it counts as new."""
        try:
            with self._transport.web(
                Request(address, method="HEAD"), timeout=_TIMEOUT_SECONDS
            ) as response:
                size, stated = response.headers["Content-Length"], parsedate_tz(
                    response.headers["Last-Modified"]
                )
        except HTTPError as error:
            if error.code in _MISSING_FILE_STATUSES:
                return None
            raise
        if size is None:
            with self._transport.web(
                Request(address), timeout=_TIMEOUT_SECONDS
            ) as response:
                size = sum(
                    map(len, iter(lambda: response.read(_SKIP_CHUNK_BYTES), b""))
                )
        modified_ns = mktime_tz(stated) * 10**9 if stated else time.time_ns()
        return {
            "file_path": address,
            "modified_ns": modified_ns,
            "size_bytes": int(size),
        }

    def open(self, path: str) -> pa.NativeFile:
        """A file that vanished after the listing reads as empty, so it is reported, not bookmarked."""
        if is_http_url(path):
            entry = self.web_entry(path)
            return pa.PythonFile(
                _HttpRangeFile(
                    path, entry["size_bytes"] if entry else 0, self._transport
                ),
                "r",
            )
        system, inner = self._locate(path)
        try:
            return system.open_input_file(inner)
        except FileNotFoundError:
            return pa.BufferReader(b"")

    def mounted_path(self, path: str) -> str | None:
        """Where other programs can open the file, if it lies on a mounted file system."""
        if is_http_url(path):
            return None
        system, inner = self._locate(path)
        return inner if isinstance(system, fs.LocalFileSystem) else None

    def _locate(self, path: str) -> tuple[fs.FileSystem, str]:
        # Only the scheme and host are parsed as a URL; percent signs in names are ordinary text.
        full = path if URL.match(path) else posixpath.join(self._root, path)
        scheme, host, inner = (URL.match(full) or URL.match(f"file://{full}")).groups(
            ""
        )
        if (scheme, host) not in self._connections:
            is_bucket = scheme in ("s3", "s3a")
            self._connections[scheme, host] = (
                (self._transport.bucket(self._s3, host), host)
                if is_bucket
                else fs.FileSystem.from_uri(f"{scheme}://{host}/")
            )
        system, base = self._connections[scheme, host]
        return system, base.rstrip("/") + inner


class _HttpRangeFile:
    """A seekable view of a web address, with one ranged request per read."""

    def __init__(self, address: str, size: int, transport: Transport) -> None:
        self._address = address
        self._size = size
        self._transport = transport
        self._at, self.closed = 0, False

    def close(self) -> None:
        self.closed = True

    def tell(self) -> int:
        return self._at

    def seek(self, offset: int, whence: int = 0) -> None:
        self._at = (0, self._at, self._size)[whence] + offset

    def read(self, count: int) -> bytes:
        if (count := min(count, self._size - self._at)) <= 0:
            return b""
        request = Request(
            self._address, headers={"Range": f"bytes={self._at}-{self._at + count - 1}"}
        )
        with self._transport.web(request, timeout=_TIMEOUT_SECONDS) as response:
            if response.status != HTTPStatus.PARTIAL_CONTENT:
                for skipped in range(0, self._at, _SKIP_CHUNK_BYTES):
                    response.read(min(_SKIP_CHUNK_BYTES, self._at - skipped))
            self._at += count
            return response.read(count)
