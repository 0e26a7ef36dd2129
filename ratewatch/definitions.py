"""Reference SQL definitions of the jobs, in the DuckDB dialect.

The queries live in the ``sql`` directories next to the jobs. They are not optimized and serve as
an independent correctness check. A file's first line may declare other files it reads as tables:
``-- uses: tidy, practice_totals``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_PACKAGES = ("ratewatch.plans", "ratewatch.streaming")

# Macros available to the SQL files. Arguments ($1 and $2) must be plain column names or numbers.
MACROS = {
    "without_markers": """(CASE WHEN $1 NOT IN (
        '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>',
        '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN $1 END)""",
    "number_in": """(CASE
        WHEN regexp_full_match($1, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(TRY_CAST(trim($1) AS DOUBLE)) THEN TRY_CAST(trim($1) AS DOUBLE) END)""",
    "date_in": """CAST(CASE
        WHEN $1 < '1900' THEN NULL
        WHEN regexp_full_match($1, '[0-9]{6}') THEN try_strptime($1 || '01', '%Y%m%d')
        WHEN regexp_full_match($1, '[0-9]{4}-[0-9]{1,2}') THEN try_strptime($1 || '-1', '%Y-%m-%d')
        WHEN regexp_full_match($1, '[0-9]{4}(-[0-9]{1,2}){2}') THEN try_strptime($1, '%Y-%m-%d')
        END AS DATE)""",
    "per_1000": "(CASE WHEN $2 > 0 THEN $1 / $2 * 1000 END)",
    "funnel_limit": """(CASE WHEN $2 > 0 AND mean_rate >= 0
        THEN mean_rate + $1 * sqrt(mean_rate / ($2 / 1000)) END)""",
    "outside_funnel": "(CASE WHEN $1 > ucl998 THEN 'high' WHEN $1 < lcl998 THEN 'low' ELSE '' END)",
    "funnel_verdict": """funnel_limit(3.09, $1) AS ucl998, funnel_limit(-3.09, $1) AS lcl998,
        outside_funnel(rate_per_1000) AS outlier""",
    "outside_chart": """(CASE WHEN $1 > ucl + 1e-9 THEN 'high'
        WHEN $1 < lcl - 1e-9 THEN 'low' ELSE '' END)""",
}


def build_definition_sql(name: str) -> str:
    """Build a self-contained query over the input tables, inlining dependencies as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS MATERIALIZED (\n{_load_sql(dep)})"
        for dep in _resolve_dependencies(name)
    )
    return _expand_macros(
        f"WITH {ctes}\nSELECT * FROM (\n{_load_sql(name)})" if ctes else _load_sql(name)
    )


def _expand_macros(sql: str) -> str:
    def expand_call(match: re.Match) -> str:
        args = match[2].split(", ")
        return _expand_macros(
            re.sub(r"\$(\d)", lambda m: args[int(m[1]) - 1], MACROS[match[1]])
        )

    return re.sub(rf"\b({'|'.join(MACROS)})\(([^()]+)\)", expand_call, sql)


def _resolve_dependencies(name: str) -> list[str]:
    """Return a definition's transitive dependencies in topological order."""
    match = re.match(r"-- uses: (.+)", _load_sql(name))
    direct_deps = match[1].split(", ") if match else []
    return list(
        dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in (*_resolve_dependencies(direct_dep), direct_dep)
        )
    )


def _load_sql(name: str) -> str:
    for package in _PACKAGES:
        sql_file = files(package) / "sql" / f"{name}.sql"
        if sql_file.is_file():
            return sql_file.read_text(encoding="utf-8")
    raise KeyError(f"There is no SQL definition named {name!r}")
