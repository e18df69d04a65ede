"""Estimates of the effects of instant payments on micro-firms and formal employment."""
