"""Batch jobs that read raw files or stored tables and write warehouse tables.

Jobs are idempotent: any job can be interrupted at any point and rerun to produce the same rows.
"""
