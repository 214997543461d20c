"""Reading and publishing tables: Parquet inputs, CSV loads, versioned outputs."""

from bidwright.sources.tables import Inputs, read_inputs, read_table

__all__ = ["Inputs", "read_inputs", "read_table"]
