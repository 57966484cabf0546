"""Files in a folder that all executors share, reached by path or address."""

from __future__ import annotations

from pyarrow import fs


def folder(address: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder such as ``/data/x``, ``file:///data/x`` or ``hdfs://host/x``."""
    system, path = fs.FileSystem.from_uri(address)
    return system, path.rstrip("/")
