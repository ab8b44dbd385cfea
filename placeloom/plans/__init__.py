"""Whole runs: compose the operators, write their outputs and report counts."""
