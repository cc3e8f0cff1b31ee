"""Readers, loaders and writers for the raw inputs and the marts."""

from adtrail.sources.tables import Inputs, SchemaMismatch, load_inputs, read_table

__all__ = ["Inputs", "SchemaMismatch", "load_inputs", "read_table"]
