"""DuckDB SQL reference implementations of some corpus plans, used to cross-check their results.

Each file is named after what it computes and expects each input table as a view of the same name.
"""

from importlib.resources import files


def load_statements() -> dict[str, str]:
    """Load every SQL statement in this package, keyed by file name without the extension."""
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    }
