"""Helpers that replay a table as a landing folder of several files."""

import os
import tempfile

import pyarrow.parquet as pq


def split_table(base: str, name: str, order: str, parts: int) -> tuple[str, list[str]]:
    """Write the table sorted by ``order`` as ``parts`` files with rising mtimes.

    Returns a staging folder holding the files and their names in order; tests
    move them one at a time into a landing folder.
    """
    table = pq.read_table(os.path.join(base, f"{name}.parquet")).sort_by(order)
    stage = tempfile.mkdtemp(prefix="eventide-stage-")
    size = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        chunk = table.slice(i * size, size)
        path = os.path.join(stage, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        names.append(path)
    return stage, names


def land(files: list[str], folder: str, start_mtime: int = 1_700_000_000) -> None:
    """Hard-link files into ``folder`` with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    for i, src in enumerate(files):
        dst = os.path.join(folder, os.path.basename(src))
        os.link(src, dst)
        os.utime(dst, (start_mtime + i * 10, start_mtime + i * 10))
