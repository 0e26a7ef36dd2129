"""Pipeline settings and a loader for YAML or JSON config files."""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from ratewatch.functions.drug_codes import ANTIBACTERIALS
from ratewatch.functions.rates import Z95, Z998
from ratewatch.operators.totals import PER_ROW
from ratewatch.sources.delivery import DEFAULT_COLUMN_MAP, ColumnMap


@dataclass(frozen=True)
class Settings:
    column_map: ColumnMap = field(default_factory=lambda: DEFAULT_COLUMN_MAP)
    code_prefix: str = ANTIBACTERIALS
    denominator: str = PER_ROW
    z95: float = Z95
    z998: float = Z998
    rolling_window: int = 3

    def __post_init__(self):
        if self.rolling_window < 1:
            raise ValueError("The rolling window must be at least one month.")


def load_settings(
    spark: SparkSession,
    column_map_path: str | None = None,
    parameters_path: str | None = None,
) -> Settings:
    """Load settings from the given files, using defaults for anything unspecified.

    The column map has the form ``{file type: {standard name: header}}``. Supported parameters are
    ``code_prefix``, ``denominator``, ``rolling_window`` and ``control_limits`` (``z95``, ``z998``).
    """
    parameters = _read_yaml(spark, parameters_path) if parameters_path else {}
    limits = parameters.get("control_limits") or {}
    return Settings(
        column_map=(
            _read_yaml(spark, column_map_path)
            if column_map_path
            else DEFAULT_COLUMN_MAP
        ),
        code_prefix=parameters.get("code_prefix", ANTIBACTERIALS),
        denominator=parameters.get("denominator", PER_ROW),
        z95=float(limits.get("z95", Z95)),
        z998=float(limits.get("z998", Z998)),
        rolling_window=int(parameters.get("rolling_window", Settings.rolling_window)),
    )


def _read_yaml(spark: SparkSession, path: str) -> dict:
    text = "".join(row.value for row in spark.read.text(path, wholetext=True).take(1))
    if path.endswith(".json"):
        return json.loads(text)
    try:
        import yaml
    except ImportError as error:
        raise ImportError(
            f"Reading {path} needs PyYAML; a JSON file works without it"
        ) from error
    # BaseLoader parses every scalar as a string, so a code such as 0501 keeps its leading zero.
    return yaml.load(text, Loader=yaml.BaseLoader) or {}
