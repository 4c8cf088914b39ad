"""Structured Streaming jobs: continuous ingestion of landed files and live zone demand."""

from farebox.streaming.demand import keep_zone_demand, read_zone_demand
from farebox.streaming.ingest import ingest_landed_files, landing_order, load_micro_batch

__all__ = ["ingest_landed_files", "keep_zone_demand", "landing_order", "load_micro_batch",
           "read_zone_demand"]
