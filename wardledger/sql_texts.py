"""The plain SQL (DuckDB dialect) that restates each query, so that tests can compare the two.

Each package keeps these texts in its `sql` folder. A text names the ones it builds on in a
first line of the form `-- uses: a, b`.
"""

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


class SqlLibrary:
    """The library's texts by name, and those of any further roots that are laid out like it."""

    def __init__(self, *further_roots: Path):
        roots = (Path(__file__).parent, *further_roots)
        self._files = {
            path.stem: path for root in roots for path in root.glob("*/sql/*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def statement(self, name: str) -> str:
        """The text as one self-contained statement over the source tables."""
        definitions = ",\n".join(
            f"{step} AS (\n{text}\n)" for step, text in self._steps(name).items()
        )
        return f"WITH {definitions}\nSELECT * FROM {name}"

    def _steps(self, name: str) -> dict[str, str]:
        text = self._files[name].read_text(encoding="utf-8").strip()
        steps = {}
        if text.startswith(_USES_DIRECTIVE):
            for used in text.splitlines()[0].removeprefix(_USES_DIRECTIVE).split(","):
                steps |= self._steps(used.strip())
        return steps | {name: text}
