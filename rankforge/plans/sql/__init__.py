"""DuckDB SQL that states what some jobs return, over the input tables
registered as views under their names.  Each file is named after the job it
describes; the test suite compares every job with its SQL."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statements() -> dict[str, str]:
    """Job name to SQL text."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
