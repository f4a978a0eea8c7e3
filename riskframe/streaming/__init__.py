"""Structured Streaming jobs: scoring of logged requests."""

from riskframe.streaming.scoring import score_requests, stream_score

__all__ = ["score_requests", "stream_score"]
