"""Reusable DataFrame operators; they know nothing about crime data."""
