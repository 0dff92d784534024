"""Structured Streaming jobs: keyed ingest, live reports, counts, preview."""

from carepay.streaming.ingest import Target, start_ingest, start_keyed_ingest, stream_run_id
from carepay.streaming.live import LiveSums, change_recorder, read_live_sums
from carepay.streaming.counts import start_message_counts, message_counts
from carepay.streaming.preview import start_preview

__all__ = [
    "Target",
    "message_counts",
    "start_ingest",
    "start_keyed_ingest",
    "LiveSums",
    "change_recorder",
    "read_live_sums",
    "start_message_counts",
    "start_preview",
    "stream_run_id",
]
