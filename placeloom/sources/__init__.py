"""Readers for the tables and files the directory jobs consume."""
