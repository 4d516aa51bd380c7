"""Tests for the corpus operators. All texts, addresses and archives built here are synthetic."""
