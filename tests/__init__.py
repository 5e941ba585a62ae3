"""Tests for the groundstop package."""
