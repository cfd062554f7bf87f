"""Tests that the documentation lists every available job."""

from pathlib import Path

import pytest

from daybeat.cli import get_available_jobs


@pytest.mark.parametrize("page", ["README.md", "docs/jobs.md"])
def test_every_job_is_documented(page):
    text = (Path(__file__).parents[1] / page).read_text(encoding="utf-8")
    assert [name for name in get_available_jobs() if f"`{name}`" not in text] == []
