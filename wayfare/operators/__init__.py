"""Parameterised DataFrame building blocks used by the reports and jobs."""
