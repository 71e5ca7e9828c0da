"""Reference SQL for the month-batch queries, written against the raw tables.

Each file in ``sql/`` is one SELECT over the six raw inputs (``txn_drops``,
``terminal_drops``, ``blacklist_drops``, ``src_clients``, ``src_accounts``,
``src_cards``). A first line ``-- uses: a, b`` names other files whose
results it reads; :func:`reference_sql` inlines them as common table
expressions, so every statement runs on its own in DuckDB. The SQL states what
each query returns in the plainest form (correlated subqueries, direct
windows), independent of the DataFrame plans that compute it at scale.
"""

from __future__ import annotations

from importlib import resources

_PACKAGE = "fraudmart.plans"


def _text(name: str) -> str:
    return resources.files(_PACKAGE).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if not first.startswith("-- uses:"):
        return []
    return [part.strip() for part in first[len("-- uses:"):].split(",") if part.strip()]


def _body(text: str) -> str:
    lines = text.splitlines()
    if lines and lines[0].startswith("-- uses:"):
        lines = lines[1:]
    return "\n".join(lines).strip()


def available() -> list[str]:
    folder = resources.files(_PACKAGE).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The statement for ``name`` with everything it uses inlined."""
    order: list[str] = []

    def visit(current: str, trail: tuple[str, ...]) -> None:
        if current in trail:
            raise ValueError(f"circular use: {' -> '.join(trail + (current,))}")
        if current in order:
            return
        for dep in _uses(_text(current)):
            visit(dep, trail + (current,))
        order.append(current)

    visit(name, ())
    ctes = [f"{dep} AS (\n{_body(_text(dep))}\n)" for dep in order[:-1]]
    body = _body(_text(name))
    if not ctes:
        return body
    lines = body.splitlines()
    first = next(i for i, line in enumerate(lines) if not line.lstrip().startswith("--"))
    if lines[first].lstrip().upper().startswith("WITH "):
        # The statement has its own WITH: append its expressions to ours.
        lines[first] = lines[first].lstrip()[len("WITH "):]
        return f"WITH {', '.join(ctes)},\n" + "\n".join(lines)
    return f"WITH {', '.join(ctes)}\n{body}"
