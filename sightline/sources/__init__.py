"""Readers and writers for the tables and files the jobs consume and produce."""
