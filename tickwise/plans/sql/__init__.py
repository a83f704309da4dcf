"""Reference SQL for the queries, over the landed tables as named views.

Each ``<query>.sql`` states in plain SQL what the query of the same name
returns; the tests run it with DuckDB over the same Parquet files and
compare. Shared steps live in ``_*.sql`` fragments that ``load`` prepends.
"""

from __future__ import annotations

from importlib import resources

_FRAGMENT_ORDER = (
    "_bars",
    "_index_rows",
    "_raw_bars",
    "_kpi_input_bars",
    "_kpi_input_raw",
    "_kpis",
    "_watch_returns",
    "_adjusted",
)


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def _split(text: str) -> tuple[list[str], str]:
    lines = text.strip().splitlines()
    uses = [line.split()[-1] for line in lines if line.startswith("-- uses ")]
    rest = "\n".join(line for line in lines if not line.startswith("-- uses ")).strip()
    return uses, rest


def load(name: str) -> str:
    """The full SQL of a query: the fragments it uses, then its own text."""
    uses, rest = _split(_text(name))
    needed: set[str] = set()
    todo = list(uses)
    while todo:
        f = todo.pop()
        if f not in needed:
            needed.add(f)
            todo.extend(_split(_text(f))[0])
    if not needed:
        return rest
    ctes = ",\n".join(_split(_text(f))[1] for f in _FRAGMENT_ORDER if f in needed)
    sep = "\n" if rest.upper().startswith("SELECT") else ",\n"
    return f"WITH RECURSIVE {ctes}{sep}{rest}"


def available() -> list[str]:
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )
