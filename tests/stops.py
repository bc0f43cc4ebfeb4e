"""Fault injection helpers that simulate a node failure at a chosen point in a job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest

from comeback.sources.folders import HadoopFolder


@contextmanager
def stopped_before_commit(table: str, number: int = 1) -> Iterator[None]:
    """Fail a table's n-th write after its files are on disk but before the commit, and expect the block to raise."""
    original_publish = HadoopFolder.publish_json

    def publish_or_fail(folder: HadoopFolder, name: str, content: dict) -> None:
        if (
            folder.path.endswith(f"/{table}/_commits")
            and int(name.removesuffix(".json")) == number
        ):
            raise RuntimeError("stopped on purpose")
        original_publish(folder, name, content)

    with patch.object(HadoopFolder, "publish_json", publish_or_fail), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def count_commits_by_table(root_dir: Path) -> dict[str, int]:
    """Return the number of commits for each table under ``root_dir``."""
    return {
        commits_dir.parent.name: len(list(commits_dir.glob("*.json")))
        for commits_dir in root_dir.rglob("_commits")
    }
