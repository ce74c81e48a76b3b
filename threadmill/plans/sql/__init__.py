"""DuckDB SQL reference queries for cross-checking plan results.

Each file is named after its plan and expects each input table as a view of the same name.
"""

from importlib.resources import files
from importlib.resources.abc import Traversable

_SHARED_VIEWS_FILE = "shared_views.sql"


def with_shared_views(query: str) -> str:
    """Wrap `query` in a complete statement that defines the shared views as CTEs."""
    views = (files(__name__) / _SHARED_VIEWS_FILE).read_text("utf-8")
    return f"WITH\n{views}SELECT * FROM (\n{query})"


def load_statements(sql_dir: Traversable | None = None) -> dict[str, str]:
    """Map each `.sql` file stem in `sql_dir` (default: this package) to its complete statement."""
    return {
        file.name.removesuffix(".sql"): with_shared_views(file.read_text("utf-8"))
        for file in (sql_dir or files(__name__)).iterdir()
        if file.name.endswith(".sql") and file.name != _SHARED_VIEWS_FILE
    }
