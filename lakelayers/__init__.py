"""Turns files landing in a data lake into current, quality-checked tables, on plain Apache Spark."""

from lakelayers.operators.latest import Versioning
from lakelayers.plans.lake import Lake
from lakelayers.plans.load import TableLoad
from lakelayers.plans.monitor import MonitorSpec, follow_logs, refresh_report
from lakelayers.plans.run import RefreshFailed, RefreshSkipped, refresh_tables, run
from lakelayers.plans.spec import Layer, RawLayer, TableSpec
from lakelayers.sources.landing import Landing, RowStream
from lakelayers.streaming.ingest import Redeliveries

__all__ = [
    "Lake",
    "Landing",
    "Layer",
    "MonitorSpec",
    "RawLayer",
    "Redeliveries",
    "RefreshFailed",
    "RefreshSkipped",
    "RowStream",
    "TableLoad",
    "TableSpec",
    "Versioning",
    "follow_logs",
    "refresh_report",
    "refresh_tables",
    "run",
]
