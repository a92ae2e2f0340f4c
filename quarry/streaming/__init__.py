"""Incremental versions of the bronze load, the partner rollup and gold."""
