"""DuckDB statements that state what some table builds return.

They are an independent second statement of the rules, used to check the Spark
jobs. Each ``sql/<name>.sql`` file reads the input tables as views of the same
names. A statement may build on other statements: a leading
``-- uses: a, b`` line names them, and :func:`composed` defines each one as a
common table expression ahead of the statement.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def statement(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def uses(name: str) -> list[str]:
    deps: list[str] = []
    for line in statement(name).splitlines():
        line = line.strip()
        if line.startswith("-- uses:"):
            deps += [d.strip() for d in line[len("-- uses:"):].split(",") if d.strip()]
    return deps


def _body(name: str) -> str:
    return "\n".join(line for line in statement(name).splitlines()
                     if not line.lstrip().startswith("--")).strip()


def _order(name: str, seen: list[str]) -> None:
    for dep in uses(name):
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)


def composed(name: str) -> str:
    """The statement with every statement it uses defined in a WITH clause."""
    deps: list[str] = []
    _order(name, deps)
    body = _body(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS MATERIALIZED (\n{_body(d)}\n)" for d in deps)
    if body[:4].upper() == "WITH" and body[4:5].isspace():
        return f"WITH {ctes},\n{body[5:].lstrip()}"
    return f"WITH {ctes}\n{body}"
