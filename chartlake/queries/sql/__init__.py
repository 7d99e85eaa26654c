"""What the queries return, stated a second time in DuckDB's SQL so that tests can compare the two.

A file is named after its query and reads the input tables as views. It may use the subqueries in
`_shared.sql` and the macros in `_macros.sql`; `statements` writes both out.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent

_ARGUMENT_PATTERN = r"(?:[^(),]|\((?:[^()]|\([^()]*\))*\))+"
_MACRO_CALL_PATTERN = re.compile(
    rf"@(\w+)\(({_ARGUMENT_PATTERN}(?:,{_ARGUMENT_PATTERN})*)\)"
)


def load_statements(folder: Path = _SQL_DIR) -> dict[str, str]:
    """The complete statement of every query that has a file in `folder`, by the query's name."""
    return {
        path.stem: expand_statement(path.read_text())
        for path in sorted(folder.glob("[!_]*.sql"))
    }


def expand_statement(statement: str) -> str:
    """A statement that stands on its own: macros expanded, and the shared subqueries it needs in front."""
    macros = _read_sections("_macros.sql")
    shared = _read_sections("_shared.sql")
    needed: dict[str, str] = {}

    def expand_call(call: re.Match) -> str:
        arguments = [
            argument.strip() for argument in re.findall(_ARGUMENT_PATTERN, call[2])
        ]
        body = re.sub(
            r"\$(\d)", lambda place: arguments[int(place[1]) - 1], macros[call[1]]
        )
        return _MACRO_CALL_PATTERN.sub(expand_call, body)

    def resolve(text: str) -> str:
        text = _MACRO_CALL_PATTERN.sub(expand_call, text)
        for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", text):
            if name in shared and name not in needed:
                needed[name] = f"{name} AS MATERIALIZED ({resolve(shared[name])})"
        return text

    statement = resolve(statement)
    return (
        f"WITH {', '.join(needed.values())}\nSELECT * FROM ({statement})"
        if needed
        else statement
    )


def _read_sections(file_name: str) -> dict[str, str]:
    """The parts of a file that start with a line `-- name: ...`, without their comments."""
    _, *parts = re.split(
        r"^-- name: (\w+)$", (_SQL_DIR / file_name).read_text(), flags=re.MULTILINE
    )
    return {
        name: re.sub(r"(?m)^--.*$", "", text).strip()
        for name, text in zip(parts[::2], parts[1::2])
    }
