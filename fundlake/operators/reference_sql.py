"""Reference SQL for the models, for checking the Spark jobs with another engine.

Each file in ``sql/`` is one SELECT named for the model it computes. A first
line ``-- uses: a, b`` names the models it reads; the landed tables are read
under their own names. ``reference_sql(name)`` returns one statement that
defines the needed models as common table expressions, in dependency order.
The SQL is written for DuckDB.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

from fundlake import DEFAULT_AS_OF, DEFAULT_RUN_TS

SQL_DIR = Path(__file__).parent / "sql"

_TITLE = re.compile(r"TITLE\(([A-Za-z_][A-Za-z0-9_.]*)\)")


def _title_case_sql(x: str) -> str:
    # Upper-case a letter at the start or after white space or punctuation other
    # than an apostrophe; lower-case the rest.
    t = f"trim({x})"
    return (
        f"(CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length({t}) + 1), "
        f"lambda i: CASE WHEN i = 1 OR (regexp_matches(substr({t}, i - 1, 1), '[[:space:][:punct:]]') "
        f"AND substr({t}, i - 1, 1) <> '''') THEN upper(substr({t}, i, 1)) ELSE lower(substr({t}, i, 1)) END), '') END)"
    )


@lru_cache(maxsize=None)
def _read(name: str) -> tuple[str, tuple[str, ...]]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    deps: tuple[str, ...] = ()
    body = []
    for line in text.splitlines():
        m = re.match(r"--\s*uses:\s*(.*)", line)
        if m:
            deps = tuple(d.strip() for d in m.group(1).split(",") if d.strip())
        elif not line.startswith("--"):
            body.append(line)
    return "\n".join(body), deps


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str, as_of=DEFAULT_AS_OF, run_ts=DEFAULT_RUN_TS) -> str:
    order: list[str] = []

    def visit(n: str):
        if n in order:
            return
        for d in _read(n)[1]:
            visit(d)
        order.append(n)

    # Helper relations read only landed tables; they are found by name below.
    def all_deps(n: str):
        body, deps = _read(n)
        for d in deps:
            all_deps(d)
        for helper in re.findall(r"\b(cur_[a-z_]+|nav_landed|metadata_landed|market_flat|ratings_flat|dim_dates)\b", body):
            if helper != n and (SQL_DIR / f"{helper}.sql").exists():
                visit(helper)
        visit(n)

    all_deps(name)
    ctes = [f"{n} AS (\n{_read(n)[0]}\n)" for n in order if n != name]
    body = _read(name)[0]
    if ctes and body.lstrip().upper().startswith("WITH"):
        body = f"SELECT * FROM (\n{body}\n)"
    sql = ("WITH " + ",\n".join(ctes) + "\n" if ctes else "") + body
    sql = _TITLE.sub(lambda m: _title_case_sql(m.group(1)), sql)
    sql = sql.replace("AS_OF", f"DATE '{as_of}'").replace("RUN_TS", f"TIMESTAMP '{run_ts}'")
    return sql
