"""Batch jobs. Each composes sources and operators, writes its tables and returns its reports.

Jobs share state only through persisted tables, so each can be rerun independently.
"""
