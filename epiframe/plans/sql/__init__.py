"""Reference SQL for the jobs, runnable on DuckDB over the three raw inputs.

Each ``<name>.sql`` file states what the job of that name returns. A file may
refer to other jobs by name (``clean_cases``, ``vaccination_coverage``...);
``reference_sql`` prepends those as common table expressions, so the result
needs only the views ``case_reports``, ``vaccination_reports`` and
``country_ref``. The test suite compares each Spark job with its SQL.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources


@cache
def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def _body(name: str) -> str:
    lines = [ln for ln in _text(name).splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def _deps(name: str, names: set[str]) -> list[str]:
    body = _body(name)
    return [n for n in sorted(names) if n != name and re.search(rf"\b{n}\b", body)]


def reference_sql(name: str) -> str:
    """Self-contained SQL for ``name`` with its dependencies inlined."""
    names = set(available())
    order: list[str] = []

    def visit(n: str) -> None:
        for d in _deps(n, names):
            visit(d)
        if n not in order:
            order.append(n)

    visit(name)
    deps = order[:-1]
    if not deps:
        return _body(name)
    ctes = ",\n".join(f"{d} AS (\n{_body(d)}\n)" for d in deps)
    main = _body(name)
    leading_with = re.compile(r"^\s*with\s", re.IGNORECASE)
    if leading_with.match(main):
        return f"WITH {ctes},\n{leading_with.sub('', main, count=1)}"
    return f"WITH {ctes}\n{main}"
