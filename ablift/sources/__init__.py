"""Readers for the daily export tables and the landing folder."""
