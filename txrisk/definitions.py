"""Reference SQL queries for jobs whose results can be specified exactly.

Each subpackage stores its queries in a ``sql`` directory, one DuckDB SQL file per job. The queries
favour clarity over performance, and the tests validate the Spark implementations against them.
``{{name}}`` includes another file as a subquery. Files with a leading underscore are include-only fragments.
"""

import re
from pathlib import Path


def load_all() -> dict[str, str]:
    """Return the reference queries with includes expanded, keyed by job name."""
    paths = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    templates = {
        path.stem.lstrip("_"): path.read_text(encoding="utf-8") for path in paths
    }

    def expand_includes(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}",
            lambda match: f"(\n{expand_includes(match[1])})",
            templates[name],
        )

    return {
        path.stem: expand_includes(path.stem)
        for path in paths
        if not path.stem.startswith("_")
    }
