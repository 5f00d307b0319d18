"""Tests for tillhouse."""
