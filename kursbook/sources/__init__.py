"""Readers for the raw inputs: ledger tables, workbooks and rate documents."""
