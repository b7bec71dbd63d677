"""Subscription revenue, retention and plan transition reports."""
