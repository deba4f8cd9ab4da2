"""Tests for the roomtide library."""
