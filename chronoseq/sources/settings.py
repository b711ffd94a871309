"""Dataset settings from a YAML file."""

from __future__ import annotations

from dataclasses import fields
from typing import TypeVar

import yaml

Config = TypeVar("Config")


def read_settings(path: str, kind: type[Config]) -> list[Config]:
    """One ``kind`` of settings (``LookbackConfig``, ``EpisodeConfig``) per entry of the file's list ``datasets``.

    Settings that an entry leaves out keep their defaults. An unknown setting, a missing or a repeated name is an
    error, as it would otherwise build a dataset nobody asked for. The file is read where the job is started.
    """
    with open(path, encoding="utf-8") as file:
        entries = (yaml.safe_load(file) or {}).get("datasets") or []
    known = {f.name for f in fields(kind)}
    for entry in entries:
        if unknown := set(entry) - known:
            raise ValueError(f"{path}: unknown settings {sorted(unknown)}")
    names = [entry.get("name") for entry in entries]
    if None in names or len(set(names)) < len(names):
        raise ValueError(f"{path}: every dataset needs a name of its own")
    return [kind(**{k: tuple(v) if isinstance(v, list) else v for k, v in entry.items()}) for entry in entries]
