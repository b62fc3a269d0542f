"""What the queries return, stated plainly in DuckDB's SQL, with no regard for scale. The tests compare the two.

Each file holds one SELECT and may use another file's name as a table. `name(lines)` is that table computed
from other raw lines than those of `raw_prices`.
"""

import re
from importlib import resources

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN) (?:\w+\()?(\w+)")
_TABLE_FUNCTION_PATTERN = re.compile(r"\bFROM (\w+)\((\w+)\)")


def names() -> list[str]:
    """The names of all statements."""
    entries = resources.files(__name__).iterdir()
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in entries
        if entry.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """The named statement with all it builds on, needing only the input tables as views."""
    known, parts = set(names()), {}

    def over_other_lines(call: re.Match) -> str:
        return f"FROM ({build_statement(call[1]).replace('FROM raw_prices', f'FROM {call[2]}')})"

    def include(part: str) -> None:
        text = (
            resources.files(__name__)
            .joinpath(f"{part}.sql")
            .read_text(encoding="utf-8")
        )
        for table in _TABLE_REFERENCE_PATTERN.findall(text):
            if table in known and table not in parts:
                include(table)
        parts[part] = _TABLE_FUNCTION_PATTERN.sub(over_other_lines, text)

    include(name)
    definitions = ",\n".join(
        f"{part} AS MATERIALIZED (\n{text})" for part, text in parts.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
