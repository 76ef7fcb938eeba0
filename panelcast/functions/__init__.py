"""Column expressions (JVM side) and small numerical helpers for grouped functions."""

from panelcast.functions.labels import repair_label

__all__ = ["repair_label"]
