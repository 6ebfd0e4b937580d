"""SQL statements of what some jobs compute, for checking the Spark jobs
against a second engine.

Each statement is a ``.sql`` file beside the operator module it describes,
written for DuckDB over the input tables as views named after them. A file
may start with ``-- uses: a, b`` to build on other statements; ``statement``
inlines those as common table expressions so the result runs on its own.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent / "operators"


def _source(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def _uses(text: str) -> list[str]:
    for line in text.splitlines():
        line = line.strip()
        if line.startswith("-- uses:"):
            return [u.strip() for u in line[len("-- uses:"):].split(",") if u.strip()]
    return []


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def statement(name: str) -> str:
    """Standalone SQL for ``name`` with its dependencies inlined."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(_source(n)):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    body = _source(name).strip().rstrip(";")
    if not order:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_source(dep).strip().rstrip(';')}\n)" for dep in order)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS result"
