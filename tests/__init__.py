"""Tests for the rollbook library."""
