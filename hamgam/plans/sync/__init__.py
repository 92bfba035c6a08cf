"""Nightly jobs that sync source records to the CRM."""
