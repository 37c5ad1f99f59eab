"""Tests for the earnmark library."""
