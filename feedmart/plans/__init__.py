"""Batch job definitions: inputs, outputs, execution order and failure conditions.

Jobs return their findings instead of raising on bad data. A result that can fail the run is a
``JobResult``, whose failure the CLI raises after all outputs are written.
"""
