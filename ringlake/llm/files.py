"""Files that tasks write and read themselves, in a folder that all workers reach."""

from __future__ import annotations

from pyarrow import fs


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path there."""
    if ":" not in path.split("/")[0]:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(path)


def make_folder(path: str) -> None:
    system, inner = locate(path)
    system.create_dir(inner)


def mounted(path: str) -> str:
    """The path of a file that can be memory-mapped."""
    system, inner = locate(path)
    if not isinstance(system, fs.LocalFileSystem):
        raise ValueError(f"{path} can't be memory-mapped: name a folder that is mounted on every worker")
    return inner
