"""Reference SQL for the jobs whose result SQL can state exactly.

Each ``sql/<job>.sql`` file runs in DuckDB over views named after the tables
(``case_lines``, ``term_map``, ``triage_scores``) and returns what the job of
the same name returns.  The test suite compares the two.
"""

from __future__ import annotations

from importlib import resources


def all_sql() -> dict[str, str]:
    folder = resources.files("casewise.plans") / "sql"
    return {
        p.name[: -len(".sql")]: p.read_text(encoding="utf-8")
        for p in sorted(folder.iterdir(), key=lambda x: x.name)
        if p.name.endswith(".sql")
    }
