"""Jobs composed from sources, functions and operators.

Beside the modules lie ``<job>.sql`` files: DuckDB statements of what some
jobs return, over the landed tables registered as views ``quote_documents``,
``listings`` and ``sector_map``.  The tests compare the Spark jobs with them.
Shared steps live in ``_<step>.sql`` and are spliced in where a statement
writes ``{{step}}``; ``{{mean(x,k,p)}}`` expands to the exact decimal mean of
``x`` (``k`` input decimals) rounded half away from zero to ``p`` places.
"""

from __future__ import annotations

import re
from importlib import resources

_MEAN = re.compile(r"\{\{mean\(([^,{}]+),(\d+),(\d+)\)\}\}")
_STEP = re.compile(r"\{\{(\w+)\}\}")


def _mean_sql(x: str, k: int, p: int) -> str:
    scale_in, scale_out = 10 ** k, 10 ** p
    s = f"sum(CAST(round(({x}) * {scale_in}) AS BIGINT))"
    n = f"count({x})"
    q = f"((2 * abs({s}) * {scale_out} + {n} * {scale_in}) // (2 * {n} * {scale_in}))"
    return f"(CASE WHEN {n} > 0 THEN CAST(sign({s}) * {q} AS DOUBLE) / {scale_out} + 0.0 END)"


def _expand(sql: str) -> str:
    sql = _MEAN.sub(lambda m: _mean_sql(m.group(1).strip(), int(m.group(2)), int(m.group(3))), sql)
    return _STEP.sub(
        lambda m: _expand(resources.files(__package__).joinpath(f"_{m.group(1)}.sql").read_text()),
        sql,
    )


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB statement of its result, for every job that has one."""
    out = {}
    for entry in sorted(resources.files(__package__).iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql") and not entry.name.startswith("_"):
            out[entry.name[: -len(".sql")]] = _expand(entry.read_text()).strip()
    return out
