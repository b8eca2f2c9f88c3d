"""What the queries return, stated a second time as plain DuckDB SQL over the input tables.

The statements share no code with the jobs and make no attempt to scale, which makes them an independent check.
``sql/<query>.sql`` holds one per query; ``${name}`` in it stands for ``sql/parts/<name>.sql`` as a subquery.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"


def _expand_includes(text: str) -> str:
    return re.sub(
        r"\$\{(\w+)\}", lambda part: f"({_read_sql(f'parts/{part[1]}')})", text
    )


def _read_sql(name: str) -> str:
    return _expand_includes(
        _SQL_FOLDER.joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def statement(query: str) -> str:
    """The self-contained SQL for one query."""
    return _read_sql(query)


def list_sql_queries() -> list[str]:
    """The names of the queries that have a statement."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_FOLDER.iterdir()
        if entry.name.endswith(".sql")
    )
