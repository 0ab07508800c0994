"""Configuration for the monthly report job: source, target, logging and amount class thresholds."""

import json
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from ledgermill.functions.money import DEFAULT_THRESHOLDS, ClassThresholds
from ledgermill.sources.csv_files import MAX_RECORD_LINES
from ledgermill.sources.formats import check_format, check_save_mode

# Key aliases for compatibility with existing configuration files.
_ALIASES = {
    "basepath": "folder",
    "type": "format",
    "loadMode": "mode",
    "logFileName": "name",
}


@dataclass(frozen=True)
class SourceConfig:
    """Input settings. ``folder`` holds one file or subdirectory per dataset: ``<dataset>.<format>`` or ``<dataset>``.

    See `read_csv` for ``max_record_lines``. If ``refuse_empty`` is set, an empty dataset fails the run.
    """

    folder: str
    format: str = "csv"
    max_record_lines: int = MAX_RECORD_LINES
    refuse_empty: bool = False

    def __post_init__(self) -> None:
        check_format(self.format)
        if self.max_record_lines < 1:
            raise ValueError("max_record_lines must be at least 1")


@dataclass(frozen=True)
class TargetConfig:
    """Output settings. Each report is written as a table under ``folder``, up to ``parallel_writes`` at a time.

    With the default format, a failed overwrite leaves the existing report intact. Plain files have no such guarantee.
    """

    folder: str
    format: str = "versioned"
    mode: str = "overwrite"
    parallel_writes: int = 6

    def __post_init__(self) -> None:
        check_format(self.format)
        check_save_mode(self.mode)

    def path(self, table_name: str) -> str:
        """Return the output path for the given table."""
        return f"{self.folder.rstrip('/')}/{table_name}"


@dataclass(frozen=True)
class LogConfig:
    """Logging settings. Each run creates a log file in the local ``folder``, named ``name`` plus a timestamp."""

    folder: str
    name: str = "ledgermill"


@dataclass(frozen=True)
class JobConfig:
    """Top-level job configuration. Each field maps to a section of the JSON file."""

    source: SourceConfig
    target: TargetConfig
    classes: ClassThresholds = DEFAULT_THRESHOLDS
    logging: LogConfig | None = None

    @classmethod
    def from_file(cls, path: str | Path) -> "JobConfig":
        """Load a JSON config file. Unknown sections or keys raise an error, so typos can't fall back to defaults."""
        try:
            sections = dict(json.loads(Path(path).read_text(encoding="utf-8")))
            return cls(
                **{
                    name: _parse_section(name, dict(settings))
                    for name, settings in sections.items()
                }
            )
        except (TypeError, ValueError) as error:
            raise ValueError(f"invalid configuration in {path}: {error}") from error


def _parse_section(name: str, settings: dict[str, Any]) -> Any:
    section_types = {
        "source": SourceConfig,
        "target": TargetConfig,
        "classes": ClassThresholds,
        "logging": LogConfig,
    }
    if name not in section_types:
        raise ValueError(f"unknown section {name!r}")
    return section_types[name](
        **{_ALIASES.get(key, key): value for key, value in settings.items()}
    )
