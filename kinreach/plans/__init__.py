"""Restartable batch jobs that read inputs, compose operators and write outputs."""
