"""Batch jobs and reports composed from the operators.

Some jobs have a DuckDB statement of their result in a ``.sql`` file named after
the job, beside this module. Those statements are test oracles only; the jobs
never run them. A file whose first line is ``-- after: loaded_tables`` continues
the shared WITH clauses of ``loaded_tables.sql`` (the cleaned feeds and loaded
tables stated in SQL); ``customer_states.sql`` adds the states of customers to them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_PRELUDE_MARK = "-- after: "
_PRELUDES = {"loaded_tables", "customer_states"}


def reference_sql(name: str) -> str:
    """The DuckDB statement of job ``name`` over the raw tables registered as views."""
    text = (_HERE / f"{name}.sql").read_text()
    first, _, rest = text.partition("\n")
    if first.startswith(_PRELUDE_MARK):
        prelude = reference_sql(first[len(_PRELUDE_MARK):].strip())
        return prelude.rstrip() + "\n" + rest
    return text


def reference_sql_names() -> list[str]:
    """Jobs that have a DuckDB statement of their result."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in _PRELUDES)
