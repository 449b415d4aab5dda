"""Helpers for inspecting data files and query plans."""

import contextlib
import io
from pathlib import Path

from pyspark.sql import DataFrame


def data_files(root: str, suffix: str = ".parquet") -> dict[str, tuple[int, bytes]]:
    """Map the relative path of each non-hidden data file to its modification time and content."""
    files = {path.relative_to(root): path for path in Path(root).rglob(f"*{suffix}")}
    return {
        str(relative_path): (path.stat().st_mtime_ns, path.read_bytes())
        for relative_path, path in files.items()
        if path.is_file()
        and not any(part.startswith((".", "_")) for part in relative_path.parts)
    }


def physical_plan(rows: DataFrame) -> str:
    """Return a DataFrame's physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        rows.explain()
    return output.getvalue()
