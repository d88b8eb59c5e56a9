"""Data-center inventory, telemetry and incident analytics on Apache Spark."""

from coldaisle.plans.scope import Scope, TimeRange
from coldaisle.session import build_session
from coldaisle.sinks.tables import Store
from coldaisle.sources.estate import Estate
from coldaisle.streaming.runner import Pace

__all__ = ["Estate", "Pace", "Scope", "Store", "TimeRange", "build_session"]
