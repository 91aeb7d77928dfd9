"""Recency, frequency and value (RFV) segmentation of payment accounts on Apache Spark."""

from segmill.config import RFVConfig, SettingsError
from segmill.model import RFVModel, RFVSegmenter
from segmill.operators.scoring import TiedEdgesError
from segmill.sources.schemas import SchemaError
from segmill.sources.scratch import scratch_scope

__all__ = [
    "RFVConfig",
    "RFVModel",
    "RFVSegmenter",
    "SchemaError",
    "SettingsError",
    "TiedEdgesError",
    "scratch_scope",
]
