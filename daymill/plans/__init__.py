"""Warehouse jobs that load data, rebuild tables, run checks and publish readiness markers."""
