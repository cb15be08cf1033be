"""What the sink of a stream keeps between micro-batches.

A stream that stops between its sink's commit and its own checkpoint runs its last micro-batch
again. ``EpochState`` therefore keeps, beside what holds after a micro-batch, what held before it, so
a repeated one starts from the same state and replaces its own result.
"""

from __future__ import annotations

from collections.abc import Mapping

from ..plans.row_log import RowLog


class EpochState(RowLog):
    """The entries of one stream's sink."""

    def before(self, epoch: int) -> dict[str, str]:
        """The entries as they stood before ``epoch``."""
        held = self.warehouse.current(self.name)
        last = int(held.get("_epoch", -1))
        if epoch < last:
            raise ValueError(f"{self.name} already holds micro-batch {last}; a new checkpoint needs a new warehouse")
        return self.warehouse.current(f"{self.name}_before") if epoch == last else held

    def publish(self, epoch: int, entries: Mapping[str, str]) -> None:
        self.warehouse.replace_entries({self.name: {**entries, "_epoch": str(epoch)}, f"{self.name}_before": self.before(epoch)})
