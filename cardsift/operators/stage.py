"""Base class and persistence helpers for fitted pipeline stages."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, fields

from pyspark.ml import Transformer
from pyspark.sql import DataFrame

from cardsift.sources.folders import Folder

STATE_FILE = "fitted_state.json"


@dataclass
class Stage(Transformer):
    """A `pyspark.ml` transformer that holds all of its fitted state in dataclass fields.

    Subclasses provide a `fit` class method that aggregates training rows. Statistics are applied
    as literals, so a row's output is the same whether processed alone, in a batch or in a stream.
    """

    def __post_init__(self) -> None:
        super().__init__()


def save_stages(stages: Sequence[Stage], folder: Folder) -> None:
    """Save fitted statistics to one JSON file, and fitted DataFrames as Parquet alongside it."""
    entries = []
    for index, stage in enumerate(stages):
        entry = {"stage": type(stage).__name__, "values": {}, "tables": {}}
        for field in fields(stage):
            value = getattr(stage, field.name)
            if isinstance(value, DataFrame):
                entry["tables"][field.name] = table_name = (
                    f"fitted_{index}_{field.name}"
                )
                folder.write_table(table_name, value)
            else:
                entry["values"][field.name] = value
        entries.append(entry)
    folder.write_document(STATE_FILE, entries)


def load_stages(folder: Folder, stage_classes: Iterable[type[Stage]]) -> list[Stage]:
    """Load saved stages. Each stage's class must be listed in `stage_classes`."""
    classes_by_name = {
        stage_class.__name__: stage_class for stage_class in stage_classes
    }
    stages = []
    for entry in folder.read_document(STATE_FILE):
        tables = {
            name: folder.read_table(table_name)
            for name, table_name in entry["tables"].items()
        }
        stages.append(classes_by_name[entry["stage"]](**entry["values"], **tables))
    return stages
