"""Tests for closebell."""
