"""Reconciliation of warehouse transactions against the core banking ledger."""
