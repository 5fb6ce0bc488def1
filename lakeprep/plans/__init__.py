"""The jobs: each public function takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``.  Jobs that
write tables keep them under the session's shared checkpoint folder.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what job ``name`` returns, over views named like the input tables.

    These statements are independent restatements used to test the jobs.  Shared
    pieces (for example the parsed logs) are written once and spliced in where a
    file says ``{{piece}}``.
    """
    text = (_SQL_DIR / f"{name}.sql").read_text()
    text = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return _PLACEHOLDER.sub(lambda m: "(\n" + reference_sql(m.group(1)) + "\n)", text).strip()


def reference_sql_names() -> list[str]:
    """Jobs that have reference SQL (shared pieces that are not jobs included)."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
