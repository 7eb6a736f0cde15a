"""Load Spark SQL queries from named files, so analysts can edit them without changing code."""

from importlib.resources import files
from pathlib import Path

BUNDLED_QUERIES_DIR = files("wattloom.sources") / "stored"


class UnknownName(LookupError):
    """Raised when a stored query, or a table it references, doesn't exist."""


def load_query(name: str, folder: str | Path | None = None) -> str:
    """Return the contents of ``NAME.sql``. The name is matched against the folder's files, never used as a path."""
    entries = (Path(folder) if folder else BUNDLED_QUERIES_DIR).iterdir()
    query_files = {
        entry.name.removesuffix(".sql"): entry
        for entry in entries
        if entry.name.endswith(".sql")
    }
    if name not in query_files:
        raise UnknownName(
            f"no stored query is named {name!r}; there are: {', '.join(sorted(query_files))}"
        )
    return query_files[name].read_text(encoding="utf-8")
