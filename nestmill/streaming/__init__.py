"""Streaming versions of the batch pipelines that process arriving files and resume on restart."""

from nestmill.streaming.flow import Flow

__all__ = ["Flow"]
