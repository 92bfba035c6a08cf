"""Hamgam syncs versioned business tables to a CRM using Spark."""

__version__ = "0.1.0"
