"""Tests for the pageledger package."""
