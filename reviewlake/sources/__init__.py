"""Reading and writing: source tables, keyed snapshots, delimited text and
columnar copies."""

from reviewlake.sources.inputs import read_source, stream_path
from reviewlake.sources.keyed import publish_keyed, read_keyed

__all__ = ["publish_keyed", "read_keyed", "read_source", "stream_path"]
