"""Micro-firm entries, exits and stocks from the tax-regime registry and the establishment registry."""
