"""Reference SQL for jobs whose result plain SQL can state, one `<job>.sql` file each.

Each file is DuckDB SQL over the stored tables registered as views under their
own names (`person_nodes`, `acted_in_rels`, ...). Tests run it next to the job
and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def expected_sql() -> dict[str, str]:
    """Job name to its reference SQL."""
    folder = resources.files(__name__)
    return {
        f.name[: -len(".sql")]: f.read_text(encoding="utf-8")
        for f in folder.iterdir()
        if f.name.endswith(".sql")
    }
