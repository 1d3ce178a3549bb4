"""Streaming pipeline for customer directory documents."""

from __future__ import annotations

from nestmill.operators import Tables, relationalize
from nestmill.plans import customers
from nestmill.streaming.flow import Flow


def stream_relationalized_documents(flow: Flow) -> Tables:
    """Append each document to ``root`` and its customers to ``root_customers``.

    The join key is the document's unique ``line_id``. It is independent of batches and tasks, so
    keys never collide and a replayed batch produces the same keys.
    """
    documents_df = customers.parse_documents(flow.read(customers.LINES_SCHEMA))
    return flow.append_tables(relationalize(documents_df, key="line_id"))
