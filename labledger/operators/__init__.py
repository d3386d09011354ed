"""Relational operators the jobs are built from: dedupe, validation, intervals, ranking."""
