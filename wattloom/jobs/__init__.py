"""Batch jobs that write to warehouse tables.

Each job takes its run time as an argument and can be rerun after an interruption without duplicating rows.
"""
