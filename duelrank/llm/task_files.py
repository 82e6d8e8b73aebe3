"""Direct file I/O from tasks, in a directory shared by all executors."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote

from pyarrow import fs


class Folder(NamedTuple):
    """A directory on an Arrow file system: a local mount, HDFS, S3, GCS or Azure."""

    files: fs.FileSystem
    path: str


def resolve_folder(location: str) -> Folder:
    """Resolve a fully qualified Hadoop path, such as ``s3a://bucket/folder``, to a ``Folder``."""
    scheme, _, rest = location.partition(":")
    uri = f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    return Folder(*fs.FileSystem.from_uri(uri))


@contextmanager
def own_folder(parent: str) -> Iterator[Folder]:
    """Create a temporary directory for one task attempt and delete it on exit."""
    filesystem, path = resolve_folder(f"{parent}/task-{uuid.uuid4().hex}")
    filesystem.create_dir(path)
    try:
        yield Folder(filesystem, path)
    finally:
        filesystem.delete_dir(path)
