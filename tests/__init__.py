"""Tests for the ebbline library."""
