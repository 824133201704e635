"""Sources: the trade topic, the Parquet layers and stand-in trades."""

from tradelake.sources.layers import read_layer

__all__ = [ "read_layer"]
