"""Reference SQL that specifies each job's expected output independently of its Spark implementation.

The files are in an ``sql`` directory next to the jobs. They target DuckDB, with the input tables registered as views,
and favour clarity over performance. A ``${name}`` placeholder expands to another specification as a subquery.
"""

from collections.abc import Iterable
from pathlib import Path
from string import Template

_ROOT = Path(__file__).parent


def find_specification_files(extra_roots: Iterable[Path] = ()) -> dict[str, Path]:
    """Map specification names to SQL files in this library and in the packages under ``extra_roots``."""
    return {
        path.stem: path
        for root in (_ROOT, *extra_roots)
        for path in sorted(root.glob("*/sql/*.sql"))
    }


def load_specification(name: str, extra_roots: Iterable[Path] = ()) -> str:
    """Return a self-contained SQL statement for ``name``, with placeholders expanded recursively."""
    files = find_specification_files(extra_roots)

    def expand(spec_name: str) -> str:
        template = Template(files[spec_name].read_text(encoding="utf-8"))
        return template.safe_substitute(
            {ref: f"(\n{expand(ref)})" for ref in template.get_identifiers()}
        )

    return expand(name)
