"""What the jobs compute, stated a second time in DuckDB SQL over the input tables. The tests compare the two.

The statements favour plainness over speed and assume the time zone UTC. A line ``-- uses: a, b`` names the other
statements that one reads as tables.
"""

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """The statement in ``<name>.sql``, complete with everything that it uses."""
    parts: dict[str, str] = {}

    def include(part: str) -> None:
        text = files(__name__).joinpath(f"{part}.sql").read_text(encoding="utf-8")
        for used in re.findall(
            r"\w+", "".join(re.findall(r"^-- uses:(.*)$", text, re.MULTILINE))
        ):
            include(used)
        parts.setdefault(part, text)

    include(name)
    return (
        "WITH "
        + ",\n".join(f"{part} AS (\n{text})" for part, text in parts.items())
        + f"\nSELECT * FROM {name}"
    )
