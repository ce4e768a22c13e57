"""Batch identifiers that let a sink skip already committed batches, making appends idempotent."""

from __future__ import annotations

import uuid
from typing import NamedTuple


class BatchId(NamedTuple):
    """A writer id and batch sequence number. A replayed micro-batch keeps the same id."""

    writer: str
    number: int

    def __str__(self) -> str:
        return f"{self.writer}-{self.number}"

    @classmethod
    def fresh(cls) -> BatchId:
        """Generate a unique id for a one-off append."""
        return cls(uuid.uuid4().hex, 0)
