"""Fault injection: crash a job after its data files are written but before the table commits them."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from vigilog.sources import files


class Crash(Exception):
    pass


@contextmanager
def crash_at_commit(table_folder: str, just_after: bool = False) -> Iterator[None]:
    """Raise Crash just before the table whose path ends in `table_folder` commits, or afterwards if `just_after` is set."""
    create_text = files.create_text

    def create_text_with_crash(spark, path: str, text: str) -> None:
        is_target_manifest = f"/{table_folder}/_manifests/" in path
        if just_after or not is_target_manifest:
            create_text(spark, path, text)
        if is_target_manifest:
            raise Crash(path)

    with patch.object(files, "create_text", create_text_with_crash):
        yield
