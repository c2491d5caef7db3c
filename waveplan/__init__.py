"""Plan a data platform migration from its usage logs, on Spark."""

from waveplan.settings import Settings, WaveRules, Weights
from waveplan.sources.namespace import Namespace
from waveplan.sources.store import Store

__all__ = ["Namespace", "Settings", "Store", "WaveRules", "Weights"]
