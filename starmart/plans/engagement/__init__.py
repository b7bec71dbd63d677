"""Player engagement metrics: volume, timing and regularity of play."""
