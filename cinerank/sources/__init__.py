"""Readers for the catalogue, the ratings log and the raw landing data."""
