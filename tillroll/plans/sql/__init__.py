"""DuckDB statements stating what each report returns, over views named
``txn_raw``, ``product_raw``, ``store_raw`` and ``receipt_raw``.  The tests run
them next to the Spark jobs and compare the results row for row.

A statement may start with ``{common/<name>}``, which stands for the shared
opening of that name."""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """Text of ``<name>.sql`` in this folder with its shared opening filled in."""
    folder = resources.files(__package__)
    text = folder.joinpath(f"{name}.sql").read_text()
    for part in folder.joinpath("common").iterdir():
        text = text.replace(f"{{common/{part.name[:-4]}}}", part.read_text().rstrip())
    return text


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
