"""Grouped time series trends and forecasts per player, plan and channel."""
