"""Landing-table readers and result-table sinks."""

from marketframe.sources import landing, schemas, sinks

__all__ = ["landing", "schemas", "sinks"]
