"""SQL statements that state what a query returns, for cross-checking with another engine.

Each ``.sql`` file sits beside the module whose query it describes and reads the
input tables as views under their table names. Common table expressions that several
statements need stand once in ``spindle/shared_sql``; a line ``-- Builds on: a, b`` names them.
"""

from __future__ import annotations

import re
from importlib import resources

_BUILDS_ON = re.compile(r"^-- Builds on: (.+)\n", re.MULTILINE)


def _read(package: str, name: str) -> tuple[list[str], str]:
    """The shared parts that a file builds on, and its text without that line."""
    text = resources.files(f"spindle.{package}").joinpath(f"{name}.sql").read_text(encoding="utf-8")
    found = _BUILDS_ON.search(text)
    return (found[1].split(", ") if found else []), _BUILDS_ON.sub("", text)


def _add_part(name: str, parts: dict[str, str]) -> None:
    """Put a shared part into ``parts``, after those that it builds on."""
    if name not in parts:
        bases, text = _read("shared_sql", name)
        for base in bases:
            _add_part(base, parts)
        parts[name] = text.rstrip()


def shared_sql(*names: str) -> str:
    """The ``WITH`` clause of the named shared parts and all that they build on."""
    parts: dict[str, str] = {}
    for name in names:
        _add_part(name, parts)
    return "WITH\n" + ",\n".join(parts.values())


def load_sql(package: str, name: str) -> str:
    """The whole statement of ``<name>.sql`` in ``spindle.<package>``."""
    bases, text = _read(package, name)
    if not bases:
        return text
    shared = shared_sql(*bases)
    own = re.search(r"^WITH\n", text, re.MULTILINE)
    if own:
        return f"{text[:own.start()]}{shared},\n{text[own.end():]}"
    start = re.search(r"^(?!--)", text, re.MULTILINE).start()
    return f"{text[:start]}{shared}\n{text[start:]}"
