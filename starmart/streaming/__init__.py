"""Structured Streaming jobs that keep facts and reports up to date as extracts arrive.

Rows can arrive weeks late and device clocks are unreliable, so no job uses a watermark, which would
silently drop rows and make results depend on arrival order. Report state is bounded by the number
of calendar periods, and per-row state is kept in RocksDB or in a versioned table.
"""
