"""Readers and writers for the lake's raw, bronze and silver layers."""
