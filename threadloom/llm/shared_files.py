"""Files that tasks write to and read from shared storage, by the URI of a folder."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def _located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI; Hadoop writes local ones with a single slash."""
    local = re.fullmatch(r"(?:file:(?://)?)?(/.*)", path)
    return (fs.LocalFileSystem(), local[1]) if local else fs.FileSystem.from_uri(path)


def write_new(folder: str, suffix: str, content: list[bytes]) -> str:
    """Write a file of a name that no other attempt uses and return its path.

    A task that runs again leaves files of its earlier attempts behind; only
    those that its result names count.
    """
    system, root = _located(folder)
    system.create_dir(root, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    with system.open_output_stream(f"{root}/{name}", compression=None) as out:
        for part in content:
            out.write(part)
    return f"{folder}/{name}"


def read_all(path: str) -> bytes:
    system, place = _located(path)
    with system.open_input_stream(place, compression=None) as source:
        return source.read()
