"""Independent reference implementations of the queries in DuckDB SQL, used by the tests.

Each package keeps its specs in its ``sql`` directory, one ``SELECT`` per file. A spec can reference
another by file name, as if it were a table. ``FROM model{table: other, ...}`` evaluates a spec with
an input table replaced by the result of another spec.
"""

import re
from collections.abc import Iterable, Mapping
from pathlib import Path

_TABLE_REF_REGEX = re.compile(r"\b(FROM|JOIN) (\w+)(?:\{([^}]*)\})?")


class Specs:
    """A registry of the package's SQL specs and any others found in ``extra_dirs``."""

    def __init__(self, extra_dirs: Iterable[Path] = ()):
        self._texts = {
            file.stem: file.read_text(encoding="utf-8")
            for sql_dir in (*Path(__file__).parent.glob("*/sql"), *extra_dirs)
            for file in sql_dir.glob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def sql(self, name: str) -> str:
        """Return the SQL for the named spec, with its dependencies included as CTEs."""
        ctes: dict[str, str] = {}

        def resolve_table(table: str, overrides: Mapping[str, str]) -> str:
            if table in overrides:
                return resolve_table(overrides[table], {})
            if table not in self._texts:
                return table

            def rewrite_reference(match: re.Match) -> str:
                inline_overrides = dict(re.findall(r"(\w+): (\w+)", match[3] or ""))
                return f"{match[1]} {resolve_table(match[2], {**overrides, **inline_overrides})}"

            cte_name = "_of_".join([table, *overrides.values()])
            if cte_name not in ctes:
                ctes[cte_name] = _TABLE_REF_REGEX.sub(
                    rewrite_reference, self._texts[table]
                )
            return cte_name

        resolve_table(name, {})
        clauses = ",\n".join(
            f"{cte_name} AS MATERIALIZED (\n{query})"
            for cte_name, query in ctes.items()
        )
        return f"WITH {clauses}\nSELECT * FROM {name}\n"
