"""Tables that are loaded incrementally, one batch at a time, instead of being rebuilt."""
