"""Batch jobs that write tables or report check results. Each job is safe to rerun after an interruption."""
