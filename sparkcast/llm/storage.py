"""Binary files in the shared work folder, written and read by tasks on any file system."""

from __future__ import annotations

import uuid

from pyarrow import fs


def create(folder: str, name: str, ending: str):
    """Open a new file of a folder for writing; returns its path and the stream.

    The name is new for each attempt of a task, so a repeated or doubled task never writes
    into another's file. Readers take paths from what the successful attempts returned;
    files of lost attempts stay unread.
    """
    store, base = fs.FileSystem.from_uri(folder)
    store.create_dir(base, recursive=True)
    file = f"{name}-{uuid.uuid4().hex}{ending}"
    return f"{folder}/{file}", store.open_output_stream(f"{base}/{file}", compression=None)


def open_file(path: str):
    """Open a file for reading at any place."""
    store, base = fs.FileSystem.from_uri(path)
    return store.open_input_file(base)
