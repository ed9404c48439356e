"""Readers and writers for the event history, landing files, vectors, models and layered tables."""

from clickscore.sources.files import path_exists, read_table, table_path
from clickscore.sources.history import history_text, raw_projection, read_history_csv
from clickscore.sources.lakehouse import GoldMissing, Lakehouse, bootstrap_table, read_gold
from clickscore.sources.landing import (
    export_landing_files,
    parse_landing_lines,
    read_exported_files,
    read_landing_stream,
)
from clickscore.sources.models import (
    Coefficients,
    ModelNotReady,
    effective_coefficients,
    load_model,
    model_profile,
    publish_version,
    published_version,
    read_coefficients,
    save_coefficients,
)
from clickscore.sources.vectors import energy_lookup, load_vectors, save_vectors, version_vectors

__all__ = [
    "Coefficients",
    "GoldMissing",
    "Lakehouse",
    "ModelNotReady",
    "bootstrap_table",
    "effective_coefficients",
    "energy_lookup",
    "export_landing_files",
    "history_text",
    "load_model",
    "load_vectors",
    "model_profile",
    "parse_landing_lines",
    "path_exists",
    "publish_version",
    "published_version",
    "raw_projection",
    "read_coefficients",
    "read_exported_files",
    "read_gold",
    "read_history_csv",
    "read_landing_stream",
    "read_table",
    "save_coefficients",
    "save_vectors",
    "table_path",
    "version_vectors",
]
