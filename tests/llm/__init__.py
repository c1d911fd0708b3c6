"""Tests for the corpus operators. All texts, names and numbers are synthetic."""
