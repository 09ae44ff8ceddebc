"""Column functions built from native Spark expressions."""

from . import files, geo, times, weather

__all__ = ["files", "geo", "times", "weather"]
