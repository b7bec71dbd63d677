"""Approximate aggregations using fixed-size, mergeable sketches that avoid shuffling raw rows."""
