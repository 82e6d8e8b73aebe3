"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from duelrank.cli import get_jobs, main


def test_help_shows_docstring_summary_for_every_job(capsys):
    for name, job in get_jobs().items():
        with pytest.raises(SystemExit, match="0"):
            main([name, "--help"])
        assert job.__doc__.splitlines()[0] in capsys.readouterr().out
