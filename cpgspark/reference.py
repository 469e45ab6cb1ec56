"""The DuckDB statements that state what each job returns.

Each ``<name>.sql`` lies beside the code of job ``name`` (in ``plans`` or
``streaming``) and is written against the input tables registered as views
under their own names. Tests run the Spark job and the statement on the
same tables and compare the results.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_FOLDERS = (_ROOT / "plans", _ROOT / "streaming")


def reference_sql_names() -> list[str]:
    return sorted(p.stem for folder in _FOLDERS for p in folder.glob("*.sql"))


def reference_sql(name: str) -> str:
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text(encoding="utf-8")
    raise KeyError(name)
