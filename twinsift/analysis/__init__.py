"""Analyses built on similar pairs: provenance, parameter tuning and corpus profiling.

A *texts* DataFrame has a unique string ``id`` and a ``body``. Each function documents any other columns it requires.
"""
